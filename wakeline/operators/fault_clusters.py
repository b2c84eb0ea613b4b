"""Cluster dead letters so that each producer fault is reported as one row.

Dead letters are first reduced to patterns: the message shape and the error tokens. Similar
patterns are then grouped by a shared template key, which avoids pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.functions.json_values import json_type
from wakeline.functions.text import mask_numbers
from wakeline.operators.envelopes import failed_fields, parse_messages
from wakeline.operators.parsing import with_pushdown_barrier
from wakeline.operators.skew import with_group_aggregates

WILDCARD = "<*>"
VALID_SHAPE = "valid envelope"

# A cluster is dominant if it holds more than this share of its shape's dead letters that have error text.
DOMINANT_SHARE = 2 / 3

# A cluster is minor if its size is at most this fraction of the dominant cluster's.
MINOR_CLUSTER_SHARE = 1 / 5

# Matches one token of an error message; a quoted value counts as a single token.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|\S++'


def fault_patterns(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters by message ``shape`` and error tokens (``words``), with numbers masked."""
    parsed = with_pushdown_barrier(
        parse_messages(dead_letters.withColumnRenamed("raw_text", "body")),
        "failed",
        failed_fields(),
    )
    features = parsed.select(
        "letter_id",
        "failed_at",
        _message_shape(get("failed", 0)).alias("shape"),
        regexp_extract_all(
            mask_numbers(coalesce("error_text", lit(""))), lit(_TOKEN_PATTERN), 0
        ).alias("words"),
    )
    return (
        features.distinct()
        .groupBy("shape", "words")
        .agg(
            count("*").alias("letter_count"),
            lit(1).alias("error_variants"),
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
            F.min("letter_id").alias("example_letter_id"),
        )
    )


def fault_clusters(patterns: DataFrame) -> DataFrame:
    """Merge ``fault_patterns`` that share a shape and whose errors differ by a single token.

    Error text is unreliable, so minor clusters and dead letters without it are merged into their shape's
    dominant cluster. Minor clusters of valid envelopes stay separate, as their error is the only sign of a fault.
    """
    clusters = _merge_by_template(_with_templates(patterns))
    template = col("error_template")
    letter_count = col("letter_count")
    candidate = when(template != "", struct(letter_count, template))
    largest = F.max(candidate)
    dominant = when(
        largest["letter_count"] > DOMINANT_SHARE * F.sum(candidate["letter_count"]),
        largest,
    )
    clusters = with_group_aggregates(
        clusters,
        ["message_shape"],
        dominant.alias("dominant"),
        spread_by="example_letter_id",
    )
    is_minor = (col("message_shape") != VALID_SHAPE) & (
        letter_count <= MINOR_CLUSTER_SHARE * col("dominant.letter_count")
    )
    resolved_template = coalesce(
        when((template == "") | is_minor, col("dominant.error_template")), template
    )
    clusters = _merge_by_template(
        clusters.withColumn("error_template", resolved_template)
    )
    return clusters.select(xxhash64("message_shape", template).alias("cluster_id"), "*")


def _merge_by_template(groups: DataFrame) -> DataFrame:
    return groups.groupBy("message_shape", "error_template").agg(
        F.sum("letter_count").alias("letter_count"),
        F.sum("error_variants").alias("error_variants"),
        F.min("first_failed_at").alias("first_failed_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.min("example_letter_id").alias("example_letter_id"),
    )


def _with_templates(patterns: DataFrame) -> DataFrame:
    """Assign each pattern its most widely shared template, trying a wildcard at each token position."""
    tokens = col("words")
    wildcard_position = col("place")
    # Token hashes are combined with XOR, so removing one token from the pattern hash is O(1).
    token_hashes = transform(tokens, lambda token, index: xxhash64(token, index))
    pattern_hash = aggregate(
        token_hashes, xxhash64("shape", size(tokens)), lambda acc, x: acc.bitwiseXOR(x)
    )
    candidates = (
        with_pushdown_barrier(patterns.filter(size(tokens) > 1), "whole", pattern_hash)
        .select(
            "example_letter_id",
            "whole",
            posexplode(token_hashes).alias("place", "word"),
        )
        .select(
            "example_letter_id",
            "place",
            col("whole").bitwiseXOR(col("word")).alias("template"),
        )
    )
    wildcard_positions = (
        with_group_aggregates(
            candidates,
            ["template"],
            count("*").alias("support"),
            spread_by="example_letter_id",
        )
        .filter(col("support") > 1)
        .groupBy("example_letter_id")
        .agg(F.max(struct("support", "place"))["place"].alias("place"))
    )
    template = transform(
        tokens,
        lambda token, index: when(index == wildcard_position, WILDCARD).otherwise(
            token
        ),
    )
    output_columns = {
        "message_shape": col("shape"),
        "error_template": array_join(template, " "),
    }
    return patterns.join(wildcard_positions, "example_letter_id", "left").withColumns(
        output_columns
    )


def _mask_value(text: Column) -> Column:
    """Replace runs of digits and letters with placeholders, e.g. 14/03/2026 becomes #/#/#."""
    return regexp_replace(
        regexp_replace(mask_numbers(text), r"\p{Lu}+", "A"), r"[\p{L}&&[^A]]+", "a"
    )


def _message_shape(first_failure: Column) -> Column:
    """Describe a parsed message's first failure, masking message-specific values."""
    body = col("body")
    raw_value = first_failure["sent"]
    malformed_shape = concat_ws(
        " ",
        lit("no JSON object:"),
        when(body == "", "empty"),
        when(
            body != "",
            concat(lit("starts "), _mask_value(regexp_extract(body, r"^\W*\w?", 0))),
        ),
        when(body.rlike(r"\}\s*\{"), "and holds several objects"),
        when(body.rlike(r",\s*[\]}]"), "and has a trailing comma"),
        when(body.startswith("{") & ~body.rlike(r"\}\s*\z"), "and is cut off"),
    )
    value_type = coalesce(json_type(raw_value), lit("absent"))
    masked_value = when(
        value_type.isin("string", "number"), _mask_value(raw_value.try_cast("string"))
    )
    return (
        when(col("syntax_error").isNotNull(), malformed_shape)
        .when(
            first_failure.isNotNull(),
            concat_ws(" ", first_failure["name"], lit("is"), value_type, masked_value),
        )
        .when(body.contains("\N{REPLACEMENT CHARACTER}"), "has replaced bytes")
        .otherwise(VALID_SHAPE)
    )
