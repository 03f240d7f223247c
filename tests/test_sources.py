"""Test non-Parquet sources, ad hoc SQL, skill folders, and append and upsert tables."""

import pytest

from tests.support import assert_same_rows, create_dataframe
from tracelake.operators.database import QueryError, execute_query, preview_table
from tracelake.operators.workforce import join_employee_details
from tracelake.sources import stored
from tracelake.sources.skill_folder import read_skill_folder, write_skill_folder
from tracelake.sources.stored import BUCKET_BYTES_SETTING, AppendTable, UpsertTable
from tracelake.sources.tables import Source, load_tables, read_table, read_tables


def get_input_folders(df) -> set[str]:
    return {path.split("/")[-2] for path in df.inputFiles()}


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_source_supports_other_formats_and_table_name_overrides(
    spark, odd, tmp_path, file_format
):
    cases = read_table(spark, odd.folder, "service_cases")
    options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    cases.write.options(**options).save(
        f"{tmp_path}/tickets.{file_format}", file_format
    )
    source = Source(str(tmp_path), file_format, stored_as={"service_cases": "tickets"})
    assert source.missing_columns(spark, "service_cases") == []
    assert_same_rows(source.read(spark, "service_cases"), cases)


def test_execute_query_binds_parameters_and_rejects_invalid_queries(spark, odd):
    session = spark.newSession()
    load_tables(session, Source(odd.folder), ["employees"])
    query = "SELECT count(*) FROM employees WHERE status = :status -- as a value"
    assert execute_query(session, query, {"status": "' OR ''='"}).first()[0] == 0
    for bad_query in (
        query,
        "SELECT TOP 5 name FROM employees",
        "SELECT salary FROM employees",
        "DROP VIEW employees",
    ):
        with pytest.raises(QueryError):
            execute_query(session, bad_query)
    assert session.catalog.tableExists("employees")


def test_preview_does_not_require_sort_order(spark):
    assert [row.row_no for row in preview_table(spark.range(100), 3).collect()] == [
        1,
        2,
        3,
    ]


def test_join_employee_details_accepts_any_child_table(spark, odd):
    details = join_employee_details(
        *read_tables(spark, odd.folder, "employees", "projects"), keep_unmatched=False
    )
    assert_same_rows(
        details,
        odd.duckdb.sql("FROM employees JOIN projects USING (employee_id)").fetchall(),
    )


def test_write_skill_folder_prevents_path_traversal(spark, tmp_path):
    files = create_dataframe(
        spark, "skill_files", [{"path": "../outside/SKILL.md", "content": ""}]
    )
    assert_same_rows(write_skill_folder(files, f"{tmp_path}/skills"), files)
    assert not (tmp_path / "outside").exists()


def test_missing_skill_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_skill_folder(spark, f"{tmp_path}/nowhere")


def test_upserts_replace_groups_delete_keys_and_handle_retries(
    spark, tmp_path, monkeypatch
):
    def make_batch(values: str):
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(key, value, deleted)")

    monkeypatch.setattr(stored, "MERGE_WIDTH", 3)
    table = UpsertTable(spark, str(tmp_path), "key string, value int", ["key"])
    table.write(
        make_batch(
            "('a', 1, false), ('a', 2, false), ('b', 3, false), (NULL, 4, false)"
        ),
        0,
    )
    table.write(make_batch("('a', 5, false), (NULL, 6, false)"), 1)
    table.write(make_batch("('c', 0, false)"), 2)
    table.write(make_batch("('b', NULL, true)"), 2)
    table.write(make_batch("('d', 7, false)"), 3)
    (tmp_path / "batch-00000004").mkdir()
    (tmp_path / "batch-00000004" / "part-0.parquet").write_text(
        "left half-written, made up for the test"
    )

    assert table.next_batch() == 4
    assert_same_rows(table.read(), [("a", 5), (None, 6), ("d", 7)])
    assert_same_rows(table.read(before=2), [("a", 5), (None, 6), ("b", 3)])
    assert get_input_folders(table.read()) == {
        "merged-00000000-00000002",
        "batch-00000003",
    }


def test_append_table_compacts_in_tiers_and_ignores_incomplete_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MERGE_WIDTH", 2)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(7):
        assert table.next_batch() == batch_id
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    (tmp_path / "merged-00000006-00000006").mkdir()
    assert get_input_folders(table.read()) == {
        "merged-00000000-00000003",
        "merged-00000004-00000005",
        "batch-00000006",
    }
    assert_same_rows(table.read(), spark.range(7))


def test_key_lookup_prunes_unrelated_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MERGE_WIDTH", 2)
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, "5000")
    table = UpsertTable(session, str(tmp_path), "id bigint, version int", ["id"])
    for batch_id, step in enumerate((1, 2, 3, 5, 700)):
        batch = session.range(0, 20_000, step).selectExpr(
            "id", f"{batch_id} AS version", f"{step == 3} AS deleted"
        )
        table.write(batch, batch_id)

    matched = table.read_keys(
        session.createDataFrame([(1,), (2,), (3,), (15,), (2100,), (-1,)], "id bigint")
    )
    assert_same_rows(matched, [(1, 0), (2, 1), (15, 3), (2100, 4)])
    assert len(get_input_folders(table.read_keys(session.range(1)))) == 2
    assert len(get_input_folders(table.read())) > 40
