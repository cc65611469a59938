"""Reader for a knowledge-base JSON dump delivered as one huge JSON array,
one entity per line.

The dump is read line by line (so it splits across tasks like any text
file): framing lines ``[``/``]`` and blank lines are dropped, the trailing
comma is removed and each line is parsed with ``from_json`` against a declared
schema.  Claim values are polymorphic; they are declared as strings, which makes
Spark keep objects as their JSON text, and are resolved afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeweave.operators.relational import best_per_key

_TEXT = T.StructType([T.StructField("language", T.StringType()), T.StructField("value", T.StringType())])
_DATAVALUE = T.StructType([T.StructField("type", T.StringType()), T.StructField("value", T.StringType())])
_SNAK = T.StructType(
    [
        T.StructField("snaktype", T.StringType()),
        T.StructField("property", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("hash", T.StringType()),
        T.StructField("datavalue", _DATAVALUE),
    ]
)
_REFERENCE = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("snaks", T.MapType(T.StringType(), T.ArrayType(_SNAK))),
        T.StructField("snaks-order", T.ArrayType(T.StringType())),
    ]
)
_CLAIM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("rank", T.StringType()),
        T.StructField("mainsnak", _SNAK),
        T.StructField("qualifiers", T.MapType(T.StringType(), T.ArrayType(_SNAK))),
        T.StructField("references", T.ArrayType(_REFERENCE)),
    ]
)
_SITELINK = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("badges", T.ArrayType(T.StringType())),
        T.StructField("url", T.StringType()),
    ]
)
RAW_ENTITY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), _TEXT)),
        T.StructField("descriptions", T.MapType(T.StringType(), _TEXT)),
        T.StructField("aliases", T.MapType(T.StringType(), T.ArrayType(_TEXT))),
        T.StructField("claims", T.MapType(T.StringType(), T.ArrayType(_CLAIM))),
        T.StructField("sitelinks", T.MapType(T.StringType(), _SITELINK)),
    ]
)


def entity_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Entity JSON texts of a dump: framing and blank lines dropped, trailing commas removed."""
    text = F.regexp_replace(F.trim(F.col(column)), r",$", "")
    return lines.select(text.alias("json")).filter(F.col("json").startswith("{"))


def snak_value(snak: Column) -> Column:
    """Resolved value of a snak: item id, plain string or monolingual text; null without a value."""
    dv = snak["datavalue"]
    kind = dv["type"]
    raw = dv["value"]
    return (
        F.when(snak["snaktype"] != "value", F.lit(None).cast("string"))
        .when(kind == "wikibase-entityid", F.get_json_object(raw, "$.id"))
        .when(kind == "monolingualtext", F.get_json_object(raw, "$.text"))
        .otherwise(raw)
    )


def _snak_struct(s: Column) -> Column:
    return F.struct(
        s["snaktype"].alias("typ"),
        s["property"].alias("property"),
        s["datatype"].alias("data_type"),
        s["datavalue"]["type"].alias("value_type"),
        s["datavalue"]["value"].alias("value_json"),
        snak_value(s).alias("value"),
        s["hash"].alias("hash"),
    )


def _snaks(m: Column) -> Column:
    """All snaks of a property -> snaks map, flattened in property order."""
    empty = F.create_map().cast(T.MapType(T.StringType(), T.ArrayType(_SNAK)))
    return F.flatten(F.transform(F.map_values(F.coalesce(m, empty)), lambda arr: F.transform(arr, _snak_struct)))


def parse_entities(lines: DataFrame, column: str = "line") -> DataFrame:
    """Typed entities: language maps hold plain values, claims are flattened into an array of
    statements with resolved values, and ``claim_values`` maps each property to its values in order."""
    parsed = entity_lines(lines, column).select(F.from_json("json", RAW_ENTITY_SCHEMA).alias("e"), F.xxhash64("json").alias("version"))
    parsed = parsed.filter(F.col("e.id").isNotNull())
    claims = F.coalesce(F.col("e.claims"), F.create_map().cast(RAW_ENTITY_SCHEMA["claims"].dataType))
    statements = F.flatten(
        F.transform(
            F.map_values(claims),
            lambda arr: F.transform(
                arr,
                lambda c: F.struct(
                    c["id"].alias("id"),
                    c["mainsnak"]["property"].alias("property"),
                    c["type"].alias("typ"),
                    c["rank"].alias("rank"),
                    _snak_struct(c["mainsnak"]).alias("main_snak"),
                    _snaks(c["qualifiers"]).alias("qualifiers"),
                    F.transform(
                        F.coalesce(c["references"], F.array().cast(T.ArrayType(_REFERENCE))),
                        lambda r: F.struct(
                            _snaks(r["snaks"]).alias("snaks"), r["snaks-order"].alias("order"), r["hash"].alias("hash")
                        ),
                    ).alias("references"),
                ),
            ),
        )
    )
    claim_values = F.transform_values(
        claims,
        lambda _k, arr: F.filter(F.transform(arr, lambda c: snak_value(c["mainsnak"])), lambda v: v.isNotNull()),
    )
    entities = parsed.select(
        F.col("e.id").alias("id"),
        F.col("e.type").alias("typ"),
        F.transform_values(F.col("e.labels"), lambda _k, v: v["value"]).alias("labels"),
        F.transform_values(F.col("e.descriptions"), lambda _k, v: v["value"]).alias("descriptions"),
        F.transform_values(F.col("e.aliases"), lambda _k, arr: F.transform(arr, lambda x: x["value"])).alias("aliases"),
        statements.alias("claims"),
        claim_values.alias("claim_values"),
        F.transform(
            F.map_values(F.coalesce(F.col("e.sitelinks"), F.create_map().cast(RAW_ENTITY_SCHEMA["sitelinks"].dataType))),
            lambda s: s,
        ).alias("site_links"),
        "version",
    )
    return best_per_key(entities, ["id"], F.col("version")).drop("version")


# What is read of each statement of a property.
_STATEMENTS = "array<struct<mainsnak: struct<snaktype: string, datavalue: struct<type: string, value: variant>>>>"


def entity_properties(lines: DataFrame, properties: Sequence[str], languages: Sequence[str] = (), alias_languages: Sequence[str] = (), column: str = "line") -> DataFrame:
    """Entities with nothing but the named properties, labels and aliases.

    ``labels`` and ``aliases`` map a language, and ``claim_values`` a property, to what
    ``parse_entities`` has there.  Each line is read into a variant, from which only the
    named parts are taken, so the rest of an entity is neither converted nor shuffled.
    Of several lines for one entity the one with the least hash counts.
    """
    parsed = entity_lines(lines, column).select(F.try_parse_json("json").alias("e"), F.xxhash64("json").alias("version"))

    def value(statement: Column) -> Column:
        snak = statement["mainsnak"]
        kind, raw = snak["datavalue"]["type"], snak["datavalue"]["value"]
        text = (
            F.when(kind == "wikibase-entityid", F.try_variant_get(raw, "$.id", "string"))
            .when(kind == "monolingualtext", F.try_variant_get(raw, "$.text", "string"))
            .otherwise(F.try_variant_get(raw, "$", "string"))
        )
        return F.when(snak["snaktype"] == "value", text)

    def mapped(part: str, names: Sequence[str], kind: str, of: Callable[[Column], Column], result: str) -> Column:
        """The named fields of one part of the entity, taken in one pass, as a map without the missing ones."""
        if not names:
            return F.create_map().cast(f"map<string,{result}>")
        fields = F.try_variant_get("e", f"$.{part}", "struct<" + ", ".join(f"`{name}`: {kind}" for name in names) + ">")
        entries = F.array(*[F.struct(F.lit(name).alias("key"), fields[name].alias("value")) for name in names])
        known = F.filter(entries, lambda entry: entry["value"].isNotNull())
        return F.map_from_entries(F.transform(known, lambda entry: F.struct(entry["key"], of(entry["value"]))))

    entity_id = F.try_variant_get("e", "$.id", "string")
    rows = parsed.select(
        entity_id.alias("id"),
        # lines without an entity are left out by their null version: a filter on the id would parse each line twice
        F.when(entity_id.isNotNull(), F.col("version")).alias("version"),
        mapped("labels", languages, "struct<value: string>", lambda label: label["value"], "string").alias("labels"),
        mapped("aliases", alias_languages, "array<struct<value: string>>", lambda names: names["value"], "array<string>").alias("aliases"),
        mapped("claims", properties, _STATEMENTS, lambda found: F.filter(F.transform(found, value), lambda v: v.isNotNull()), "array<string>").alias("claim_values"),
    )
    return best_per_key(rows, ["id"], F.col("version")).filter("version is not null").drop("version")


def load_knowledge_base_dump(spark: SparkSession, path: str) -> DataFrame:
    """Parse a dump stored as text lines (or a table with a ``line`` column) into entities."""
    if path.endswith(".parquet"):
        return parse_entities(spark.read.parquet(path), "line")
    return parse_entities(spark.read.text(path), "value")
