"""Per-token lookups against small term tables (lexicon, language word lists).

A term table is collected into literal maps only after its row count has
been checked against ``max_literal_terms``; the lookup then runs inside the
projection (no shuffle, no explode).  Terms are dealt to the maps by hash, so a
lookup costs the same in a long table as in a short one.  A larger table takes the general path:
tokens are exploded with their positions, joined to the table (Spark picks
broadcast or shuffle from runtime sizes) and gathered back in position order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

MAX_LITERAL_TERMS = 20_000

# Terms in one of a literal table's maps; a lookup scans a single map.
BUCKET_TERMS = 8


def _literal(value) -> Column:
    if isinstance(value, (list, tuple)):
        return F.array(*[_literal(v) for v in value])
    if isinstance(value, dict):
        return F.struct(*[_literal(v).alias(k) for k, v in value.items()])
    return F.lit(value)


class TermLookup:
    """A key -> value table usable on arrays of keys.

    ``table`` has columns ``key`` and ``value``; keys are unique.
    """

    def __init__(self, table: DataFrame, max_literal_terms: int = MAX_LITERAL_TERMS):
        self.table = table.select("key", "value")
        self.literal: Column | None = None
        # One bounded read: at most max_literal_terms + 1 rows reach the driver,
        # and only a table within the bound becomes a literal map.
        rows = self.table.withColumn("hash", F.hash("key")).limit(max(max_literal_terms, 0) + 1).collect()
        self.is_empty = not rows
        self.rows = rows if 0 < len(rows) <= max_literal_terms else None
        if self.rows:
            self.buckets = -(-len(self.rows) // BUCKET_TERMS)
            terms = [[] for _ in range(self.buckets)]
            for row in self.rows:
                value = row["value"]
                if hasattr(value, "asDict"):
                    value = value.asDict(recursive=True)
                terms[row["hash"] % self.buckets] += [F.lit(row["key"]), _literal(value)]
            map_type = f"map<string,{self.table.schema['value'].dataType.simpleString()}>"
            self.literal = F.array(*[F.create_map(*pairs).cast(map_type) for pairs in terms])

    def lookup(self, df: DataFrame, keys: str, out: str) -> DataFrame:
        """Add ``out``: the value for each element of array column ``keys`` (null
        when absent), aligned by position.  Equal arrays are looked up once."""
        if self.literal is not None:
            return df.withColumn(out, F.transform(keys, lambda k: F.try_element_at(
                F.element_at(self.literal, F.pmod(F.hash(k), F.lit(self.buckets)) + 1), k)))
        value_type = self.table.schema["value"].dataType.simpleString()
        if self.is_empty:
            return df.withColumn(out, F.transform(keys, lambda k: F.lit(None).cast(value_type)))
        exploded = df.select(F.col(keys).alias("_keys")).distinct().select("_keys", F.posexplode("_keys").alias("_pos", "key"))
        found = (exploded.join(self.table, "key", "left")
                 .groupBy("_keys")
                 .agg(F.array_sort(F.collect_list(F.struct("_pos", "value"))).alias("_found")))
        return (df.join(found, df[keys] == found["_keys"], "left").drop("_keys")
                .withColumn(out, F.coalesce(F.transform("_found", lambda x: x["value"]),
                                            F.array().cast(f"array<{value_type}>")))
                .drop("_found"))
