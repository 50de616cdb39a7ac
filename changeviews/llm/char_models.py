"""Character Markov models as column expressions.

Characters are folded into a small alphabet of ``size`` symbols, so that counts and model have
a fixed size, whatever the input. A symbol's probability blends contexts of growing length:
each context trusts its own counts the more the oftener it was seen, and else the next
shorter one. Two models are compared by one array of log ratios, which a task looks up by
position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A context counts as much as this many observations of the next shorter one.
WEIGHT = 2.0


@dataclass(frozen=True)
class Alphabet:
    """``groups``: strings of characters that share a symbol. Symbol 0 is anything else, and the start."""

    groups: tuple[str, ...]
    order: int  # symbols of context

    @property
    def size(self) -> int:
        return len(self.groups) + 1

    def symbols(self, text: Column) -> Column:
        table = [0] * 128
        for i, group in enumerate(self.groups, 1):
            for c in group:
                table[ord(c)] = i
        lookup = F.split(F.lit(",".join(map(str, table))), ",").cast("array<int>")
        return F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.coalesce(F.get(lookup, F.ascii(c)), F.lit(0)))

    def step(self, context: Column, symbol: Column) -> Column:
        """The number of the gram that ``symbol`` forms with the gram before it."""
        return context % F.lit(self.size**self.order) * self.size + symbol

    def gram_counts(self, texts: DataFrame, label: str) -> DataFrame:
        """``gram``, ``yes``, ``no``: how often each gram occurs in ``text`` where ``label`` is true or false."""
        symbols = texts.select(F.col(label).alias("label"), self.symbols(F.col("text")).alias("s"))
        grams = F.transform("s", lambda c, i: sum(
            (F.coalesce(F.get("s", i - k), F.lit(0)) * self.size**k for k in range(1, self.order + 1)), c))
        return (symbols.select("label", F.explode(grams).alias("gram")).groupBy("gram")
                .agg(F.count_if("label").alias("yes"), F.count_if(~F.col("label")).alias("no")))

    def log_ratios(self, counts: DataFrame) -> Column:
        """A constant array: for each gram the log-likelihood of its last symbol under "yes" less that under "no"."""
        all_grams = counts.sparkSession.range(self.size ** (self.order + 1)).withColumnRenamed("id", "gram")
        model = all_grams.join(counts, "gram", "left").na.fill(0)
        for label in ("yes", "no"):
            likely = F.lit(1.0 / self.size)
            for k in range(self.order + 1):
                suffix = F.col("gram") % self.size ** (k + 1)
                seen = F.sum(label).over(Window.partitionBy(suffix))
                context = F.sum(label).over(Window.partitionBy(F.floor(suffix / self.size), F.lit(k)))
                model = model.withColumn(f"{label}{k}", (seen + WEIGHT * likely) / (context + WEIGHT))
                likely = F.col(f"{label}{k}")
        ratio = F.round(F.log(F.col(f"yes{self.order}") / F.col(f"no{self.order}")), 3)
        found = model.agg(F.array_sort(F.collect_list(F.struct("gram", ratio.alias("ratio")))).getField("ratio").alias("r")).first().r
        return F.split(F.lit(",".join(f"{x:g}" for x in found)), ",").cast("array<double>")

    def score(self, text: Column, ratios: Column) -> Column:
        """The log-likelihood ratio of a whole text."""
        return F.aggregate(
            self.symbols(text), F.struct(F.lit(0).alias("gram"), F.lit(0.0).alias("sum")),
            lambda a, c: F.struct(self.step(a.gram, c).cast("int").alias("gram"), (a["sum"] + F.get(ratios, self.step(a.gram, c))).alias("sum")),
            lambda a: a["sum"])
