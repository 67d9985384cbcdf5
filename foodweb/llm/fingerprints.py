"""Document fingerprints from the terms that matter: neither those of most documents nor those of very few.

The terms whose document frequency lies within a band make up a lexicon. Random subsets of the lexicon each give one
hash: that of a document's sorted distinct terms in the subset. Equal texts have equal hashes throughout, and an edit
changes only the hashes of subsets that hold an edited term. Subsets of several sizes serve short and long documents.

Terms are kept as 64-bit hashes. Since each occurs in a least share of the documents, the lexicon doesn't grow with the
corpus. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foodweb.llm.staging import staged

#: Each subset takes one in `rate` terms; so many subsets of each rate.
SUBSETS = ((4, 4), (32, 16), (256, 32))
_NOTHING = "-"


@dataclass(frozen=True)
class Band:
    """Shares of the documents that a term of the lexicon occurs in: from `low` to `high`."""

    low: float = 0.0005
    high: float = 0.2


def text_terms(text: Column) -> Column:
    """Hashes of the distinct terms of a text. Terms are lower-case runs of letters and digits."""
    terms = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda term: term != "")
    return F.array_distinct(F.transform(terms, lambda term: F.xxhash64(term)))


def _places(term: int | Column, size: int) -> tuple:
    """The two places that a term can have in a table of `size` terms, a power of two."""
    if isinstance(term, Column):
        return term.bitwiseAND(F.lit(size - 1)), F.shiftright(term, 32).bitwiseAND(F.lit(size - 1))
    return term & size - 1, term >> 32 & size - 1


def term_table(terms: Sequence[int]) -> list[int]:
    """A table where each of the distinct terms stands in one of its two places."""
    size = 2 << len(terms).bit_length()
    while terms:
        table: list[int | None] = [None] * size
        for term in terms:
            moved, at = term, _places(term, size)[0]
            for _ in range(500):
                moved, table[at] = table[at], moved
                if moved is None:
                    break
                at = sum(_places(moved, size)) - at
            else:  # too full: try a larger one
                break
        else:
            return [terms[0] if term is None else term for term in table]
        size *= 2
    return []


def build_lexicon(docs: DataFrame, band: Band = Band()) -> list[int]:
    """The terms that occur in enough documents, but not in too many, as a `term_table`."""
    total = docs.count()
    counts = docs.select(F.explode(text_terms(F.col("text"))).alias("term")).groupBy("term").count()
    within = counts.where(F.col("count").between(max(2, band.low * total), max(2, band.high * total)))
    return term_table(sorted(row["term"] for row in within.select("term").collect()))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` worked out once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hashes(terms: Column, rate: int, count: int) -> Column:
    """A short hash for each of `count` subsets that take one in `rate` terms."""
    def hashed(placed: Column) -> Column:
        own = lambda i: F.transform(F.filter(placed, lambda term: term["at"] == i), lambda term: term["term"])
        short = lambda terms: F.when(F.size(terms) == 0, _NOTHING).otherwise(F.substring(F.hex(F.xxhash64(terms)), 1, 8))
        return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: _once(own(i), short))

    placed = F.transform(terms, lambda term: F.struct(F.pmod(F.xxhash64(term, F.lit(rate)), F.lit(rate)).alias("at"), term.alias("term")))
    return _once(F.filter(placed, lambda term: term["at"] < count), hashed)


@dataclass(frozen=True)
class StoredLexicon:
    """A lexicon that expressions read from a table of one row, and the length of its list.

    As a literal, it would stand in every description of a plan that Spark's driver keeps, with megabytes in each.
    """

    terms: Column
    size: int

    def beside(self, docs: DataFrame) -> DataFrame:
        """`docs` with the list as the column `lexicon`.

        Expressions may use that column and any that `docs` works out once each: Spark then reads the table in its place, and no row holds the list.
        """
        return docs.withColumn("lexicon", self.terms)

    @classmethod
    def of(cls, spark: SparkSession, lexicon: list[int]) -> StoredLexicon:
        return cls(staged(spark.createDataFrame([(lexicon,)], "terms array<bigint>"), "lexicon").scalar(), len(lexicon))


def fingerprint(text: Column, lexicon: Column, size: int) -> Column:
    """One hash for each subset of the lexicon, or "-" where the text has no term of it, separated by spaces.

    `lexicon` is a `term_table` of `size` terms. A text without any of them has as many hashes of the whole text instead, so
    that only equal ones are alike.
    """
    def known(table: Column) -> Column:
        there = lambda term: F.exists(F.array(*_places(term, size)), lambda at: F.get(table, at.cast("int")) == term)
        return F.filter(text_terms(text), there)

    terms = F.sort_array(_once(lexicon, known)) if size else F.array().cast("array<bigint>")
    places = F.sequence(F.lit(0), F.lit(sum(count for _, count in SUBSETS) - 1))
    whole = _once(F.xxhash64(F.coalesce(text, F.lit(""))), lambda own: F.transform(places, lambda i: F.substring(F.hex(F.xxhash64(own, i)), 1, 8)))
    by_subset = lambda own: F.concat(*(_hashes(own, rate, count) for rate, count in SUBSETS))
    return _once(terms, lambda own: F.array_join(F.when(F.size(own) == 0, whole).otherwise(by_subset(own)), " "))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either text has a term of; 1 if all are "-"."""
    both = F.zip_with(F.split(a, " "), F.split(b, " "), lambda x, y: F.when((x != _NOTHING) | (y != _NOTHING), F.when(x == y, 1.0).otherwise(0.0)))
    share = lambda used: F.when(F.size(used) == 0, 1.0).otherwise(F.aggregate(used, F.lit(0.0), lambda total, x: total + x) / F.size(used))
    return _once(F.array_compact(both), share)


def fingerprint_documents(docs: DataFrame, lexicon: list[int] | None = None) -> DataFrame:
    """doc_id and fingerprint of each row's whole text; a null text counts as empty."""
    stored = StoredLexicon.of(docs.sparkSession, build_lexicon(docs) if lexicon is None else lexicon)
    docs = stored.beside(docs.select("doc_id", "text"))
    return docs.select("doc_id", fingerprint(F.col("text"), F.col("lexicon"), stored.size).alias("fingerprint"))


def next_documents(keys: DataFrame) -> DataFrame:
    """Each distinct row of `keys` with the next one by descending doc_id, in the columns next_*; the first follows the last.

    The rows are ordered in parts that Spark deals out by range. Only the first row of each part is looked at across parts.
    """
    order = [F.desc_nulls_last("doc_id"), F.asc("tie")]
    names = keys.columns
    parts = staged(keys.distinct().repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ordered")
    row = F.struct(*names)
    firsts = parts.groupBy("part").agg(F.min_by(row, F.struct(F.col("doc_id").isNull(), -F.col("doc_id"), "tie")).alias("first"))
    ring = Window.orderBy("part")  # one row for each part
    following = firsts.select("part", F.coalesce(F.lead("first").over(ring), F.first("first").over(ring)).alias("following"))
    linked = (parts.withColumn("next", F.lead(row).over(Window.partitionBy("part").orderBy(*order)))
              .join(following, "part").withColumn("next", F.coalesce("next", "following")))
    return linked.select(*names, *(F.col(f"next.{name}").alias(f"next_{name}") for name in names))


def compare_with_edits(docs: DataFrame, band: Band = Band()) -> DataFrame:
    """How far fingerprints withstand an edit: each text is compared with a half-replaced copy and with another document.

    In the edited text, the last floor(n_chars / 2) code points give way to the first as many (or all) of the next document
    by descending doc_id; after the last comes the first. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. A null text counts as empty. Repeated rows stand side by side in the order
    as one row, and each gets its result.
    """
    text = F.coalesce("text", F.lit(""))
    # One pair of keys that are never null serves all joins, so that Spark deals the texts out by it once.
    key = (F.xxhash64("doc_id").alias("id"), F.xxhash64(text).alias("tie"))
    own = docs.select(*key, text.alias("text"))
    links = staged(next_documents(docs.select("doc_id", *key, F.length(text).cast("long").alias("n_chars"))), "next")
    lexicon = StoredLexicon.of(docs.sparkSession, build_lexicon(docs, band))

    half = F.floor(F.col("n_chars") / 2).cast("int")
    asked = links.select(F.col("next_id").alias("id"), F.col("next_tie").alias("tie"), F.col("id").alias("to_id"), F.col("tie").alias("to_tie"), "doc_id", "n_chars")
    heads = (lexicon.beside(own.join(asked, ["id", "tie"]))
             .select(F.col("to_id").alias("id"), F.col("to_tie").alias("tie"), "doc_id", "n_chars", F.left("text", half).alias("head"),
                     fingerprint(F.col("text"), F.col("lexicon"), lexicon.size).alias("next_fingerprint"))
             .dropDuplicates(["id", "tie"]))
    edited = F.concat(F.left("text", F.length("text") - half), F.col("head"))
    texts = own.join(heads, ["id", "tie"]).select("doc_id", "n_chars", "text", edited.alias("edited"), F.sha2(F.encode(edited, "UTF-8"), 256).alias("edited_sha256"), "next_fingerprint")
    both = F.transform(F.array("text", "edited"), lambda own: fingerprint(own, F.col("lexicon"), lexicon.size))
    marked = lexicon.beside(texts).select("doc_id", "n_chars", "edited_sha256", both.alias("both"), "next_fingerprint")
    marked = marked.select("doc_id", "n_chars", "edited_sha256", F.get("both", F.lit(0)).alias("fingerprint"), F.get("both", F.lit(1)).alias("edited_fingerprint"), "next_fingerprint")
    return marked.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                         likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
