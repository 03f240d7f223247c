"""Tool discovery: the catalog of all tools listed by servers, and the registry used to route agent calls."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    lit,
    map_keys,
    max_by,
    parse_json,
    posexplode,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from tracelake.functions.messages import PLAN_TOOLS
from tracelake.functions.strict_json import (
    get_variant_array,
    to_lossless_json,
    is_protected_number,
    get_variant_object,
    protect_numbers,
    string_at,
    get_variant_value,
)
from tracelake.functions.text import null_to_empty
from tracelake.operators.rpc import ARRIVAL_ORDER, LIST_TOOLS, with_payload
from tracelake.plans.barriers import with_optimizer_barrier
from tracelake.plans.measures import following, previous
from tracelake.plans.slices import Slices, with_row_number
from tracelake.session import checkpoint

REGISTRATION_ORDER = ("server_order", "server", "tool_pos")
# Default parameter schema for tools that do not declare one.
EMPTY_PARAMETERS_SCHEMA = {"type": "object", "properties": {}}


def filter_tool_list_responses(responses: DataFrame) -> DataFrame:
    """Return all `tools/list` responses, including those that cannot be decoded."""
    return responses.filter(col("method") == LIST_TOOLS)


def listings(responses: DataFrame) -> DataFrame:
    """Return the responses that contain a tool list (possibly empty), parsed into `tools`."""

    def get_string_field(tool: Column, key: str) -> Column:
        text = string_at(tool, f"$.{key}")
        return when(~is_protected_number(text), text).alias(key)

    tools = transform(
        get_variant_array(col("reply"), "$.result.tools"),
        lambda tool: struct(
            get_string_field(tool, "name"),
            get_string_field(tool, "description"),
            to_lossless_json(get_variant_value(tool, "$.inputSchema")).alias(
                "input_schema"
            ),
        ),
    )
    decoded = with_optimizer_barrier(
        with_payload(filter_tool_list_responses(responses), exact_numbers=True),
        "tools",
        tools,
    )
    return decoded.filter(col("tools").isNotNull()).drop(
        "body", "payload", "reply", "status"
    )


def get_latest_listings(responses: DataFrame) -> DataFrame:
    """Return each server's latest listing as `server`, `server_order` and `tools`. Supports streaming input."""
    latest_listing = max_by(struct("server_order", "tools"), struct(*ARRIVAL_ORDER))
    return (
        listings(responses)
        .groupBy("server")
        .agg(latest_listing.alias("listing"))
        .select("server", "listing.*")
    )


def tool_catalog(responses: DataFrame) -> DataFrame:
    """Return one row per entry of every listing; `is_current` marks each server's latest listing."""
    slices = Slices.sample(
        filter_tool_list_responses(responses), ["server"], ARRIVAL_ORDER
    )
    ordered = slices.scan(
        listings(slices.distinct(filter_tool_list_responses(responses))),
        newer=following(col("response_id")),
    )
    return ordered.select("*", posexplode("tools").alias("tool_pos", "tool")).select(
        "response_id",
        col("tool_pos").cast("long"),
        "server",
        "server_order",
        "tool.*",
        col("newer").isNull().alias("is_current"),
    )


def explode_listings(server_listings: DataFrame) -> DataFrame:
    """Explode listings into one row per tool entry. Expects one listing per server."""
    entries = server_listings.select(
        "server", "server_order", posexplode("tools").alias("tool_pos", "tool")
    )
    return entries.select(
        "server", "server_order", col("tool_pos").cast("long"), "tool.*"
    )


def get_named_entries(server_listings: DataFrame) -> DataFrame:
    """Return the tool entries that have a name and can therefore be called."""
    return explode_listings(server_listings).filter(col("name").isNotNull())


def get_available_tools(responses: DataFrame) -> DataFrame:
    """Return the named tools in each server's latest listing. Names may repeat within or across servers."""
    return get_named_entries(get_latest_listings(responses))


def with_function_specs(tools: DataFrame) -> DataFrame:
    """Fill in each tool's missing description and schema, and add its function-calling `spec` as JSON."""
    filled = tools.withColumns(
        {
            "description": null_to_empty(col("description")),
            "input_schema": _schema_or_default(col("input_schema")),
        }
    )
    function = struct(
        "name",
        "description",
        parse_json(protect_numbers(filled.input_schema)).alias("parameters"),
    )
    return filled.withColumn(
        "spec",
        to_lossless_json(
            struct(lit("function").alias("type"), function.alias("function"))
        ),
    )


def tool_owners(tools: DataFrame) -> DataFrame:
    """Deduplicate tools by name, keeping the last registered entry.

    `offers` counts the name's registrations and `first_place` is the position of the first one.
    """
    registration_order = struct(*REGISTRATION_ORDER)
    owners = tools.groupBy("name").agg(
        max_by(
            struct("server", "description", "input_schema"), registration_order
        ).alias("owner"),
        count("*").alias("offers"),
        F.min(registration_order).alias("first_place"),
    )
    description = null_to_empty(col("owner.description")).alias("description")
    return owners.select(
        "name",
        "owner.server",
        description,
        "offers",
        "owner.input_schema",
        "first_place",
    )


def tool_registry(tools: DataFrame) -> DataFrame:
    """Return the owning server and spec for each tool name, numbered in order of first registration."""
    owners = with_row_number(
        with_function_specs(tool_owners(tools)), "name_order", ["first_place"]
    )
    parameters = map_keys(
        get_variant_object(parse_json("input_schema"), "$.properties")
    )
    parameter_count = (
        zeroifnull(array_size(parameters)).cast("long").alias("parameter_count")
    )
    return owners.select(
        "name", "name_order", "offers", "server", "description", parameter_count, "spec"
    )


def combine_tools(
    tools: DataFrame, local_names: Sequence[str] = PLAN_TOOLS
) -> DataFrame:
    """Build an agent's tool list: local tools first, then server tools in registration order.

    Duplicate names are kept. `reachable` marks the entry that calls to that name are routed to.
    """
    numbered = checkpoint(
        with_row_number(tools.drop("input_schema"), "place", REGISTRATION_ORDER)
    )
    owner_positions = (
        numbered.groupBy("name").agg(F.max("place").alias("owning_place")).drop("name")
    )
    remote_tools = numbered.join(
        owner_positions, col("place") == col("owning_place"), "left"
    ).select(
        (col("place") + len(local_names)).alias("list_pos"),
        "server",
        "name",
        null_to_empty(col("description")).alias("description"),
        (col("owning_place").isNotNull() & ~col("name").isin(list(local_names))).alias(
            "reachable"
        ),
    )
    local_tools = tools.sparkSession.tvf.posexplode(
        lit(list(local_names)).cast("array<string>")
    ).select(
        (col("pos") + 1).cast("long").alias("list_pos"),
        col("col").alias("name"),
        lit("").alias("description"),
        lit(True).alias("reachable"),
    )
    return remote_tools.unionByName(local_tools, allowMissingColumns=True)


def tool_catalog_changes(responses: DataFrame) -> DataFrame:
    """Diff each server's consecutive listings. `change` is added, removed, schema or description."""
    slices = Slices.sample(
        filter_tool_list_responses(responses), ["server"], ARRIVAL_ORDER
    )
    ordered = slices.scan(
        listings(slices.distinct(filter_tool_list_responses(responses))),
        earlier=previous(col("tools")),
    )
    entries = (
        ordered.filter(col("tools") != col("earlier"))
        .withColumn("earlier_count", array_size("earlier"))
        .select("*", posexplode(concat("earlier", "tools")).alias("place", "tool"))
        .filter(col("tool.name").isNotNull())
    )
    in_previous_listing = col("place") < col("earlier_count")
    versions = entries.groupBy(
        "response_id", col("tool.name").alias("name"), "server", "received_at"
    ).agg(
        max_by("tool", when(in_previous_listing, col("place"))).alias("old"),
        max_by("tool", when(~in_previous_listing, col("place"))).alias("new"),
    )

    def normalize_schema(version: str) -> Column:
        return to_json(
            parse_json(
                protect_numbers(_schema_or_default(col(f"{version}.input_schema")))
            )
        )

    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(normalize_schema("old") != normalize_schema("new"), "schema")
        .when(
            null_to_empty(col("old.description"))
            != null_to_empty(col("new.description")),
            "description",
        )
    )
    changes = with_optimizer_barrier(
        versions.filter(~col("old").eqNullSafe(col("new"))), "change", change_type
    )
    return changes.filter(col("change").isNotNull()).drop("old", "new")


def _schema_or_default(input_schema: Column) -> Column:
    return coalesce(input_schema, lit(json.dumps(EMPTY_PARAMETERS_SCHEMA)))
