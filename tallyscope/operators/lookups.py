"""Description lookups for SEC and ACR codes.

The lookup workbooks may repeat a code with other text, leave it blank, pad
it or write it in another case.  The clean lookup keeps one description per
(bill_type, billing_code): of the trimmed, non-blank texts, the smallest in
code-point order.  Joining it to rows never multiplies them, because the
lookup is unique on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.functions.text import EDGE_SPACE_SQL_PATTERN, blank_to_null

# Bill types whose descriptions come from a lookup workbook.
LOOKUP_TYPES = ("SEC", "ACR")


def _cleaned(code_descriptions: DataFrame) -> DataFrame:
    return code_descriptions.select(
        "bill_type", "billing_code", blank_to_null(F.col("description")).alias("text"))


def description_lookup(code_descriptions: DataFrame) -> DataFrame:
    """One row per (bill_type, billing_code) with its chosen description."""
    return (_cleaned(code_descriptions)
            .groupBy("bill_type", "billing_code")
            .agg(F.min("text").alias("description")))


def description_conflicts(code_descriptions: DataFrame) -> DataFrame:
    """Lookup codes that carry two or more different cleaned descriptions."""
    distinct_texts = _cleaned(code_descriptions).filter(F.col("text").isNotNull()).distinct()
    variants = (distinct_texts.groupBy("bill_type", "billing_code")
                .agg(F.count(F.lit(1)).alias("variants"))
                .filter(F.col("variants") >= 2))
    listed = (distinct_texts.join(variants, ["bill_type", "billing_code"], "left_semi")
              .groupBy("bill_type", "billing_code")
              .agg(F.array_sort(F.collect_list("text")).alias("descriptions")))
    return (variants.join(listed, ["bill_type", "billing_code"])
            .select("bill_type", "billing_code", F.col("variants").cast("bigint"),
                    "descriptions", F.col("descriptions")[0].alias("chosen")))


def attach_descriptions(rows: DataFrame, lookup: DataFrame,
                        own: str = "description", out: str = "description") -> DataFrame:
    """Describe each row: SEC and ACR rows take the lookup text (null when the
    code is not in the lookup); other rows keep their own trimmed cell, blank
    read as null.  The row count is unchanged."""
    looked = lookup.select("bill_type", "billing_code",
                           F.col("description").alias("_lookup_text"))
    joined = rows.join(looked, ["bill_type", "billing_code"], "left")
    text = F.when(F.col("bill_type").isin(*LOOKUP_TYPES), F.col("_lookup_text")) \
        .otherwise(blank_to_null(F.col(own)))
    return joined.withColumn(out, text).drop("_lookup_text")


_CLEAN_SQL = ("NULLIF(regexp_replace(description, '" + EDGE_SPACE_SQL_PATTERN
              + "', '', 'g'), '')")

DESCRIPTION_LOOKUP_SQL = f"""
SELECT bill_type, billing_code, min({_CLEAN_SQL}) AS description
FROM code_descriptions GROUP BY bill_type, billing_code
"""

DESCRIPTION_CONFLICTS_SQL = f"""
WITH t AS (SELECT DISTINCT bill_type, billing_code, {_CLEAN_SQL} AS text FROM code_descriptions)
SELECT bill_type, billing_code, count(*) AS variants,
       list_sort(list(text)) AS descriptions, min(text) AS chosen
FROM t WHERE text IS NOT NULL
GROUP BY bill_type, billing_code HAVING count(*) >= 2
"""

# DuckDB expression of a row's description, over `r` (rows) and `l` (lookup).
ROW_DESCRIPTION_SQL = (
    "CASE WHEN r.bill_type IN ('SEC', 'ACR') THEN l.description "
    "ELSE NULLIF(regexp_replace(r.description, '" + EDGE_SPACE_SQL_PATTERN + "', '', 'g'), '') END"
)
