"""Make the name, identifier, label, abstract and vector functions callable from SQL.

The JVM-side ones are registered as SQL functions (``CREATE TEMPORARY
FUNCTION ... RETURN expr``), so a SQL query using them is planned and code-
generated like any built-in expression; only Jaro-Winkler is the Arrow UDF.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from citeweave.functions import names
from citeweave.functions.similarity import _jaro_winkler_udf


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _clean_name_sql(arg: str) -> str:
    expr = f"translate(lower({arg}), {sql_literal(names._MAPPED + names._DROPPED)}, {sql_literal(names._BASES)})"
    expr = f"translate({expr}, {sql_literal(names.DELETED_CHARACTERS)}, '')"
    for letter, spelling in names.LETTER_FOLDS:
        expr = f"replace({expr}, {sql_literal(letter)}, {sql_literal(spelling)})"
    return f"regexp_replace({expr}, '^\\\\s+|\\\\s+$', '')"


SQL_FUNCTIONS = {
    "clean_name": ("s STRING", "STRING", lambda: _clean_name_sql("s")),
    "norm_name": ("s STRING", "STRING", lambda: f"regexp_replace({_clean_name_sql('s')}, '\\\\s', '')"),
    "short_name": (
        "s STRING",
        "STRING",
        lambda: (
            f"CASE WHEN instr({_clean_name_sql('s')}, ' ') > 0 "
            f"THEN concat(substring({_clean_name_sql('s')}, 1, 1), element_at(split({_clean_name_sql('s')}, ' ', -1), -1)) "
            f"ELSE {_clean_name_sql('s')} END"
        ),
    ),
    "bare_id": ("s STRING", "STRING", lambda: "regexp_extract(s, '([^/]*)$', 1)"),
    "clean_label": ("s STRING", "STRING", lambda: "trim(replace(lower(s), '\"', ''))"),
    "text_from_inverted": (
        "s STRING",
        "STRING",
        lambda: (
            "coalesce(array_join(transform(array_sort(filter(flatten(transform("
            "map_entries(from_json(s, 'map<string,array<bigint>>')), "
            "e -> transform(coalesce(e.value, array()), p -> named_struct('pos', p, 'token', e.key)))), "
            "x -> x.pos IS NOT NULL)), x -> x.token), ' '), '')"
        ),
    ),
    "cosine": (
        "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>",
        "DOUBLE",
        lambda: (
            "CASE WHEN aggregate(a, 0D, (acc, x) -> acc + x * x) > 0 AND aggregate(b, 0D, (acc, x) -> acc + x * x) > 0 "
            "THEN aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (acc, v) -> acc + v) / "
            "(sqrt(aggregate(a, 0D, (acc, x) -> acc + x * x)) * sqrt(aggregate(b, 0D, (acc, x) -> acc + x * x))) END"
        ),
    ),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Register the functions for this session and return their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body()}")
    spark.udf.register("jaro_winkler", _jaro_winkler_udf)
    return [*SQL_FUNCTIONS, "jaro_winkler"]
