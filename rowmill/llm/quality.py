"""Judging texts by how far their characters and common words stray from those of any language.

Everything here is a built-in expression. Learning the references takes two passes, and a third over
languages in which no words stand out; judging a document needs nothing but its own row.
"""

from __future__ import annotations

import json
import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rowmill.llm.support.frames import bind_once, text_or_empty, with_struct_fields
from rowmill.operators.skew import broadcast_hot_keys

# The bound on the references, which are collected and become a literal of the plan.
MAX_LANGUAGES = 1000

# A language's words are first counted in this many hash buckets, however large its vocabulary is.
_WORD_BUCKETS = 4096
# So many of the fullest buckets are searched per common word, as numbers and signs fill some too.
_BUCKETS_SEARCHED_PER_WORD = 4

_CONTROL_SPACE = r"\x09-\x0D"
_SYMBOLS = r"#*$%&|<>"
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# With white space, plain letters and a class for all else, these make up the character histogram.
_MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:", r"!?", _SYMBOLS)
_N_CLASSES = len(_MARKED_CLASSES) + 3
_REPEAT_WINDOW = 8
_REFERENCES = "array<struct<lang:string,char_shares:array<double>,word_shares:map<string,double>>>"


@dataclass(frozen=True)
class LanguageReference:
    """The share of each character class, and of each common word, in the texts of a language."""

    lang: str
    char_shares: Sequence[float]
    word_shares: Mapping[str, float]


@dataclass(frozen=True)
class QualityLimits:
    """What a text must meet. Distances run from 0 for equal histograms to 1 for disjoint ones.

    A histogram is tested only if it counts `min_histogram_size` characters or words, and its limit
    is widened by the distance that chance alone gives a sample of its size.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.18
    max_word_distance: float = 0.25
    min_histogram_size: int = 40


def _split_words(text: Column) -> Column:
    # Splitting at one plain character is twice as fast as splitting at a class.
    return F.array_remove(
        F.split(F.regexp_replace(text, f"[{_CONTROL_SPACE}]", " "), " "), ""
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return bind_once(
        _array_sum(counts),
        lambda n: F.transform(counts, lambda each: F.try_divide(each, n)),
    )


def _count_char_classes(text: Column) -> Column:
    """How many characters are of each marked class, of no class, white space and plain letters."""

    def counts(n_solid: Column, marked: Column) -> Column:
        patterns = [f"[^{members}]+" for members in _MARKED_CLASSES]
        patterns.append(f"[{''.join(_MARKED_CLASSES)}]+")
        by_class = (
            F.length(F.regexp_replace(marked, pattern, "")) for pattern in patterns
        )
        return F.array(*by_class, F.length(text) - n_solid, n_solid - F.length(marked))

    def from_rest(rest: Column) -> Column:
        n_controls = F.regexp_count(rest, F.lit(f"[{_CONTROL_SPACE}]"))
        n_solid = F.length(F.replace(text, F.lit(" "))) - n_controls
        marked = F.regexp_replace(rest, f"[{_PLAIN_LETTERS}{_CONTROL_SPACE}]+", "")
        return bind_once((n_solid, marked), counts)

    # One cheap pass drops the bulk of the text, so that those for the classes have little to read.
    return bind_once(
        F.regexp_replace(text, f"[{string.ascii_lowercase} ]+", ""), from_rest
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^ {_CONTROL_SPACE}]")
    )
    return bind_once(lines, lambda each: F.size(each) - F.size(F.array_distinct(each)))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more."""
    n_windows = F.size(words) - _REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(0), n_windows - 1)

    def window(values: Column, start: Column) -> list[Column]:
        return [values[start + shift] for shift in range(_REPEAT_WINDOW)]

    def hashes_repeat(hashes: Column) -> Column:
        by_window = F.transform(
            starts, lambda start: F.xxhash64(*window(hashes, start))
        )
        return F.size(F.array_distinct(by_window)) < n_windows

    def spelt_out(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(words, start)).alias("text"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, n: Column) -> Column:
            return entry["text"].isin(
                F.get(ordered, n - 1)["text"], F.get(ordered, n + 1)["text"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        def until_next(start: Column, n: Column) -> Column:
            return F.least(F.get(found, n + 1) - start, F.lit(_REPEAT_WINDOW))

        return _array_sum(F.transform(found, until_next))

    # Windows are spelt out and sorted only in the few texts where two of their hashes agree.
    exact = bind_once(
        bind_once(F.sort_array(F.transform(starts, spelt_out)), repeated_starts),
        covered,
    )
    may_repeat = bind_once(
        F.transform(words, lambda word: F.xxhash64(word)), hashes_repeat
    )
    return F.when(n_windows < 2, 0).when(may_repeat, exact).otherwise(0)


def jensen_shannon_distance(shares: Column, other_shares: Column) -> Column:
    """The distance, in base 2, of two distributions given as arrays of their shares by bin.

    In the form used here, a bin that is empty on either side adds nothing and may be left out.
    """

    def agreement(p: Column, q: Column) -> Column:
        both = p * F.log2((p + q) / p) + q * F.log2((p + q) / q)
        return F.when((p > 0) & (q > 0), both).otherwise(0.0)

    divergence = 1 - _array_sum(F.zip_with(shares, other_shares, agreement)) / 2
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _word_frequencies(words: Column, vocabulary: set[str]) -> Column:
    """A map from the words of the vocabulary that occur to their share of all words."""

    def shares(common: Column) -> Column:
        def entry(word: Column) -> Column:
            count = F.size(common) - F.size(F.array_remove(common, word))
            return F.struct(word, count / F.size(words))

        return F.map_from_entries(F.transform(F.array_distinct(common), entry))

    return bind_once(
        F.filter(words, lambda word: word.isin(sorted(vocabulary))), shares
    )


def _find_nearest_language(
    words: Column, classes: Column, references: Sequence[LanguageReference]
) -> Column:
    """The `lang` whose `chars` and `words` distances have the least sum."""
    table = F.from_json(
        F.lit(json.dumps([asdict(each) for each in references])), _REFERENCES
    )
    vocabulary = {word for reference in references for word in reference.word_shares}

    def with_rest(shares: Column) -> Column:
        return bind_once(
            shares, lambda known: F.array_append(known, 1 - _array_sum(known))
        )

    def distances(own: Column, reference: Column) -> Column:
        common = reference["word_shares"]
        seen = F.transform(
            F.map_keys(common), lambda w: F.coalesce(own["words"][w], F.lit(0.0))
        )
        by_words = jensen_shannon_distance(
            with_rest(seen), with_rest(F.map_values(common))
        )
        by_chars = jensen_shannon_distance(own["chars"], reference["char_shares"])
        found = F.struct(reference["lang"].alias("lang"), by_chars.alias("chars"))
        return bind_once(
            found.withField("words", by_words),
            lambda both: F.struct(both["chars"] + both["words"], both.alias("found")),
        )

    word_shares = _word_frequencies(words, vocabulary).alias("words")
    histograms = F.struct(_normalize_counts(classes).alias("chars"), word_shares)
    ranked = bind_once(
        histograms, lambda own: F.transform(table, lambda row: distances(own, row))
    )
    return F.when(F.size(words) > 0, F.array_min(ranked)["found"])


def _word_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(_WORD_BUCKETS))


def _build_histograms(rows: DataFrame) -> DataFrame:
    """Per `lang`, the `count` of texts by `char_class` and `share`, and of words by `bucket`.

    One scan gives both: each text lists a null for every character class, and then its words.
    """
    text, pos = F.col("text"), F.col("pos")
    entries = F.concat(
        F.array_repeat(F.lit(None).cast("string"), _N_CLASSES), _split_words(text)
    )
    return (
        rows.withColumn(
            "shares", bind_once(_count_char_classes(text), _normalize_counts)
        )
        .select("lang", "shares", F.posexplode(entries).alias("pos", "word"))
        .groupBy(
            "lang",
            F.when(pos < _N_CLASSES, pos).alias("char_class"),
            # Rounding bounds the number of distinct values that the exact median has to keep.
            F.round(F.get("shares", pos), 3).alias("share"),
            F.when(pos >= _N_CLASSES, _word_bucket(F.col("word"))).alias("bucket"),
        )
        .count()
    )


def _summarize_languages(rows: DataFrame, n_searched: int) -> DataFrame:
    """Per `lang`: `n_words`, the `medians` of its character shares, and its `fullest` word buckets.

    No word outside those `n_searched` buckets occurs more than `ceiling` times.
    """
    shares = (
        F.when(F.col("char_class") == n, F.col("share")) for n in range(_N_CLASSES)
    )
    bucket = F.when(F.isnotnull("bucket"), F.struct("count", "bucket"))
    return (
        _build_histograms(rows)
        .groupBy("lang")
        .agg(
            F.zeroifnull(F.sum(bucket["count"])).alias("n_words"),
            F.array(
                *(F.percentile(each, 0.5, F.col("count")) for each in shares)
            ).alias("medians"),
            F.sort_array(F.collect_list(bucket), asc=False).alias("ranked"),
        )
        .select(
            "lang",
            "n_words",
            "medians",
            F.slice("ranked.bucket", 1, n_searched).alias("fullest"),
            F.zeroifnull(F.get("ranked.count", n_searched)).alias("ceiling"),
        )
    )


def _collect_top_words(words: DataFrame, n_common: int) -> dict[str, dict[str, int]]:
    """Per `lang`, the counts of the most frequent values of `word` that consist of letters."""
    # As a filter, the pattern would be tried on every occurrence instead of once for each word.
    count = F.when(F.col("word").rlike(r"^[\p{L}\p{M}]+\z"), F.count("*"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = (
        words.groupBy("lang", "word")
        .agg(count.alias("n"))
        .filter(F.isnotnull("n"))
        .withColumn("rank", F.row_number().over(by_count))
        .filter(F.col("rank") <= n_common)
    )
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for row in top.collect():
        counts[row.lang][row.word] = row.n
    return counts


def _count_common_words(
    rows: DataFrame, summaries: Sequence[Row], n_common: int
) -> dict[str, dict[str, int]]:
    """The exact counts of each language's common words, without shuffling its whole vocabulary.

    Only the words in its fullest buckets are counted. That settles it if enough of them beat the
    `ceiling` of all other words. If not, all words of that language are counted.
    """
    words = rows.select("lang", F.explode(_split_words(F.col("text"))).alias("word"))
    fullest = pa.Table.from_pylist(
        [
            {"lang": each.lang, "bucket": bucket}
            for each in summaries
            for bucket in each.fullest
        ],
        pa.schema({"lang": pa.string(), "bucket": pa.int32()}),
    )
    candidates = words.withColumn("bucket", _word_bucket(F.col("word"))).join(
        broadcast_hot_keys(rows.sparkSession, fullest), ["lang", "bucket"], "left_semi"
    )
    common = _collect_top_words(candidates, n_common)

    def is_settled(summary: Row) -> bool:
        n_above = sum(
            count > summary.ceiling for count in common[summary.lang].values()
        )
        return n_above == n_common or summary.ceiling == 0

    if unsettled := [each.lang for each in summaries if not is_settled(each)]:
        common |= _collect_top_words(
            words.filter(F.col("lang").isin(unsettled)), n_common
        )
    return common


def learn_references(
    docs: DataFrame, *, n_common_words: int = 24, min_reference_words: int = 1000
) -> list[LanguageReference]:
    """Count the characters and words of every `text`, and make a reference for each `lang`.

    A character class gets its median share over the texts, which a minority of junk cannot move.
    Common words are the most frequent ones that consist of letters; ties go to the word that sorts
    first. A null `lang` gets no reference, nor does a language of under `min_reference_words`
    words, which a few odd texts could shape.
    """
    rows = docs.filter(F.isnotnull("lang")).select(
        text_or_empty("lang").alias("lang"), text_or_empty("text").alias("text")
    )
    found = _summarize_languages(
        rows, _BUCKETS_SEARCHED_PER_WORD * n_common_words
    ).take(MAX_LANGUAGES + 1)
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    summaries = sorted(
        each for each in found if each.n_words >= max(min_reference_words, 1)
    )
    words = _count_common_words(rows, summaries, n_common_words)
    return [
        LanguageReference(
            lang,
            [median / (sum(medians) or 1) for median in medians],
            {common: count / n_words for common, count in sorted(words[lang].items())},
        )
        for lang, n_words, medians, *_ in summaries
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Measure each whole `text`, and add the verdict `kept`.

    Words are split at ASCII white space. The counts are `n_words`; `word_chars`, their code points;
    `n_symbols`, the characters of `#*$%&|<>`; `n_dup_lines`, the lines with a word that equal an
    earlier one; and `n_repeat_words`, the words in eight-word windows that occur twice or more.
    `base_failed` marks texts with too few words or too many repeated ones.

    Any other text is kept unless its `char_distance` or `word_distance` to the reference of
    `nearest_lang` is beyond the limit. Its own language label is not used, so may be null or wrong.

    A null or blank text counts zero everywhere, has null distances and fails. Without references,
    distances are null and only the base rules apply. Equally near languages rank by name.
    """
    text = text_or_empty("text")

    def strays(distance: Column, limit: float, size: Column, n_bins: int) -> Column:
        by_chance = (n_bins - 1) / (8 * math.log(2) * F.greatest(size, F.lit(1)))
        is_beyond = distance * distance > limit**2 + by_chance
        return F.coalesce((size >= limits.min_histogram_size) & is_beyond, F.lit(False))

    def verdict(
        words: Column, classes: Column, n_repeated: Column, nearest: Column
    ) -> Column:
        n_words = F.size(words).cast("bigint")
        n_chars = _array_sum(classes)
        n_word_bins = 1 + max((len(each.word_shares) for each in references), default=0)
        repeats = 100 * n_repeated > limits.max_repeat_percent * n_words
        base_failed = (n_words < limits.min_words) | repeats
        odd_chars = strays(
            nearest["chars"], limits.max_char_distance, n_chars, _N_CLASSES
        )
        odd_words = strays(
            nearest["words"], limits.max_word_distance, n_words, n_word_bins
        )
        counts = {
            "n_words": n_words,
            "word_chars": n_chars - classes[_N_CLASSES - 2],
            "n_symbols": classes[_MARKED_CLASSES.index(_SYMBOLS)],
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": n_repeated,
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            base_failed.alias("base_failed"),
            (~(base_failed | odd_chars | odd_words)).alias("kept"),
            nearest["lang"].alias("nearest_lang"),
            nearest["chars"].alias("char_distance"),
            nearest["words"].alias("word_distance"),
        )

    def measured(words: Column, classes: Column) -> Column:
        measures = _count_repeated_words(words), _find_nearest_language(
            words, classes, references
        )
        return bind_once(measures, lambda *values: verdict(words, classes, *values))

    return with_struct_fields(
        docs, bind_once((_split_words(text), _count_char_classes(text)), measured)
    )
