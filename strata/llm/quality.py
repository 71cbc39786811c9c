"""Quality rules whose cutoffs follow the corpus.

Every document gets a few measures of its text. Quantile sketches of these
measures per language and source, merged into sketches per language, give the
range that is usual there; a document far outside both ranges is rejected. How
far a source may go beyond its language is bounded, so a source full of junk
doesn't pass as usual. All steps are native expressions, and only the small
table of ranges is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: White space that separates words.
SPACES = " \t\n\x0b\f\r"

#: Measures with ranges, and how far beyond the usual spread each may lie at least.
MEASURES = {"symbol_share": 0.05, "duplicate_line_share": 0.4, "repeated_word_share": 0.45, "word_length": 1.5}

#: A value is an outlier from so many interquartile ranges beyond the quartiles.
REACH = 4.0

_MEASURED, _RANGES = "__measured", "__ranges"


def _words(text: Column) -> Column:
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[ \t-\r]+"))


def _shift(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def measured(docs: DataFrame) -> DataFrame:
    """docs with one more column, a struct of text measures (null text counts as empty).

    Repeated three-word windows are found by sorting: window hashes are sorted
    with their positions in the low bits, so equal windows become neighbours,
    which are then compared word by word.
    """
    text = F.coalesce("text", F.lit(""))
    rest = [F.col(f"`{c}`") for c in docs.columns]
    step = docs.select(*rest, _words(text).alias("__words"), F.split(text, "\n").alias("__lines"))
    step = step.select(
        *rest,
        *["__words", "__lines"],
        F.length(F.bin(F.size("__words"))).alias("__bits"),
        F.transform("__words", lambda w, i: F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2))).alias("__hashes"),
    )
    some_repeat = F.size(F.array_distinct("__hashes")) < F.size("__hashes")
    step = step.select(*rest, *["__words", "__lines", "__bits"], F.when(some_repeat, F.col("__hashes")).alias("__hashes"))
    step = step.select(
        *rest,
        *["__words", "__lines", "__bits"],
        (_shift(F.lit(1).cast("long"), F.col("__bits")) - 1).alias("__mask"),
        F.sort_array(F.transform("__hashes", lambda h, i: _shift(h, F.col("__bits")).bitwiseOR(i.cast("long")))).alias("__sorted"),
    )

    def window_at(entry: Column) -> Column:
        return F.slice("__words", entry.bitwiseAND(F.col("__mask")).cast("int") + 1, F.lit(3))

    def same_window(entry: Column, index: Column) -> Column:
        other = F.get("__sorted", index)
        same_hash = F.call_function("shiftrightunsigned", entry.bitwiseXOR(other), F.col("__bits")) == 0
        return same_hash & (window_at(entry) == window_at(other))

    repeated = F.filter("__sorted", lambda x, j: same_window(x, j - 1) | same_window(x, j + 1))
    step = step.select(
        *rest,
        F.size("__words").cast("long").alias("__n"),
        F.length(F.array_join("__words", "")).cast("long").alias("__chars"),
        F.filter("__lines", lambda s: F.btrim(s, F.lit(SPACES)) != "").alias("__lines"),
        F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.col("__mask")))).alias("__starts"),
    )
    measures = F.struct(
        F.col("__n").alias("n_words"),
        F.col("__chars").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(
            F.transform(F.coalesce("__starts", F.array().cast("array<bigint>")), lambda p, k: F.least(F.lit(3), F.coalesce(F.get("__starts", k + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, covered: total + covered,
        ).alias("n_repeat_words"),
    )
    # Explode, so that a later filter is not rewritten in terms of the nested expressions above.
    return step.select(*rest, F.explode(F.array(measures)).alias(_MEASURED))


def _measure(name: str) -> Column:
    """A measure as a share, null for documents without words."""
    m = F.col(_MEASURED)
    return {
        "symbol_share": F.try_divide(m.n_symbols, m.word_chars),
        "duplicate_line_share": F.try_divide(m.n_dup_lines, m.n_lines),
        "repeated_word_share": F.try_divide(m.n_repeat_words, m.n_words),
        "word_length": F.try_divide(m.word_chars, m.n_words),
    }[name]


def usual_ranges(scored: DataFrame) -> DataFrame:
    """Per language and source: lowest and highest usual value of each measure.

    ``scored`` is what ``measured`` returns. A range covers what is usual in
    the source or in its whole language, whichever reaches further, so a small
    or odd source doesn't condemn ordinary documents. A source adds at most the
    reach of its language once more on either side.
    """
    by_source = stored(
        scored.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(_measure(m)).alias(m) for m in MEASURES]),
        "quality-sketches",
    )
    by_language = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def fences(sketch: str, slack: float) -> tuple[Column, Column, Column]:
        quartiles = F.when(
            F.kll_sketch_get_n_double(sketch) > 0,
            F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.75))),
        )
        low, high = F.get(quartiles, F.lit(0)), F.get(quartiles, F.lit(1))
        width = F.greatest(REACH * (high - low), F.lit(slack))
        return low - width, high + width, width

    def ranges(sketches: DataFrame, keys: list[str], side: str) -> DataFrame:
        found = {m: fences(m, slack) for m, slack in MEASURES.items()}
        return sketches.select(*keys, F.struct(*[F.struct(a.alias("low"), b.alias("high"), w.alias("reach")).alias(m) for m, (a, b, w) in found.items()]).alias(side))

    own = ranges(by_source, ["lang", "source"], "own")
    language = ranges(by_language, ["lang"], "language").withColumnRenamed("lang", "__lang")
    both = own.join(language, own.lang.eqNullSafe(F.col("__lang")))
    widest = [
        F.struct(
            F.least(f"language.{m}.low", F.greatest(f"own.{m}.low", F.col(f"language.{m}.low") - F.col(f"language.{m}.reach"))).alias("low"),
            F.greatest(f"language.{m}.high", F.least(f"own.{m}.high", F.col(f"language.{m}.high") + F.col(f"language.{m}.reach"))).alias("high"),
        ).alias(m)
        for m in MEASURES
    ]
    return stored(both.select("lang", "source", F.struct(*widest).alias(_RANGES)), "quality-ranges")


def judged(scored: DataFrame, ranges: DataFrame, min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """``scored`` with ``base_failed`` and ``kept`` added to its struct of measures.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated three-word windows. ``kept``:
    neither that nor any measure outside its usual range.
    """
    rows, own = scored.alias("d"), ranges.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), _RANGES)
    joined = rows.join(own, F.col("d.lang").eqNullSafe(F.col("__lang")) & F.col("d.source").eqNullSafe(F.col("__source")), "left")
    m = F.col(_MEASURED)
    failed = (m.n_words < min_words) | (100 * m.n_repeat_words > max_repeated_percent * m.n_words)
    usual = F.lit(True)
    for name in MEASURES:
        usual &= F.coalesce(_measure(name).between(F.col(f"{_RANGES}.{name}.low"), F.col(f"{_RANGES}.{name}.high")), F.lit(True))
    rest = [F.col(f"d.`{c}`") for c in scored.columns if c != _MEASURED]
    return joined.select(*rest, m.withField("base_failed", failed).withField("kept", ~failed & usual).alias(_MEASURED))


def quality_report(docs: DataFrame) -> DataFrame:
    """doc_id, the measures, ``base_failed`` and ``kept`` for each row of docs.

    docs needs doc_id, text, lang and source; nulls in lang and source form
    groups of their own. Each text is measured once.
    """
    scored = stored(measured(docs.select("doc_id", "text", "lang", "source")).drop("text"), "quality-measures")
    return judged(scored, usual_ranges(scored)).select("doc_id", f"{_MEASURED}.*")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that pass, with their columns unchanged.

    Texts are measured once for the ranges and once more as they pass the
    filter, which spares a shuffle of all texts.
    """
    ranges = usual_ranges(stored(measured(docs.select("text", "lang", "source")).drop("text"), "quality-measures"))
    return judged(measured(docs), ranges).where(F.col(_MEASURED).kept).drop(_MEASURED)
