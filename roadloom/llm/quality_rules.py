"""Reject documents that are short, repetitive, or unlike the prose of any language in the corpus.

A document's histograms of character classes and of common words are compared with a language's
reference histograms by their Jensen-Shannon distance. Only SQL functions are used, and a document is
judged within its row. To judge them, texts are shuffled only if there are more references than ``LEADING_LANGUAGES``.

The *pooled* reference is the median of all languages over broader classes, in which scripts do not differ. It
judges the texts of a language that has no reference, and it judges the references, so that junk under a label of
its own does not become its own standard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from roadloom.llm.frames import (
    WHITE_SPACE,
    with_columns_evaluated_once,
    quoted,
    text_digest,
    unwrap,
    sanitize_text,
    split_words,
    wrap,
)
from roadloom.operators.skew import deduplicate_by_key, with_join_hint
from roadloom.workspace import materialize_with_count, materialize, measured

SYMBOL_PATTERN = "[#*$%&|<>]"
# A character belongs to the first class that matches it, or else to a last class of symbols.
CHARACTER_CLASSES = {
    "lower case": r"\p{Ll}",
    "white space": r"[\x20\x09-\x0D\p{Z}]",
    "upper case": r"[\p{Lu}\p{Lt}]",
    "uncased letters": r"[\p{L}\p{M}]",
    "digits": r"\p{N}",
    "prose punctuation": r"[\p{P}&&[^!#%&*/@\\_\[\]{}]]",
}
# The places in a histogram that make up each broad class, and its usual share in prose. In the pooled reference,
# usual prose weighs as much as a language of so many texts, so that it prevails in a very small corpus.
BROAD_CLASSES = {(0, 1, 3): 0.94, (2,): 0.025, (4,): 0.005, (5,): 0.028, (6,): 0.002}
PRIOR_WEIGHT = 100
# The references of so many leading languages are written into the plan. All others are found by a join.
N_TOP_LANGUAGES = 16
N_COMMON_WORDS = 16
MAX_WORD_LENGTH = 4
MIN_DOCUMENTS = 5

# Shares are summed as whole numbers of this many parts, so that sums do not depend on their order.
_FIXED_POINT_SCALE = 10_000_000
# Enough for the position of a word in any array.
_POSITION_BITS = 31
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
_REFERENCE_FIELDS = {
    "name": "string",
    "common_words": "array<string>",
    "word_shares": "array<double>",
    "class_shares": "array<double>",
}


@dataclass(frozen=True)
class QualityRules:
    """Limits for a document. Distances run from 0 to 1.

    A short text strays from the reference by chance. The squared limits therefore grow by ``noise`` times
    the divergence that is expected of a sample of its length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.25
    noise: float = 3.0


def learn_references(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    rules: QualityRules = QualityRules(),
    n_common_words: int = N_COMMON_WORDS,
    max_word_length: int = MAX_WORD_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """One row per language: ``name, n_documents, common_words, word_shares, class_shares``.

    They are learned from all texts that have a language and pass the base rules. Each distinct text of a
    language counts once, however many copies it has.
    Common words are the most frequent of up to ``max_word_length`` characters, as written. Class shares are
    medians, which junk does not move. A language with under ``min_documents`` such texts gets no row.
    """
    named = docs.select(
        col(language).cast("string").alias("name"), sanitize_text(text).alias("text")
    )
    return _learn_from_profiles(
        _build_profiles(named.filter("name IS NOT NULL"), rules, max_word_length),
        n_common_words,
        min_documents,
    )


def _learn_from_profiles(
    profiles: DataFrame, n_common_words: int, min_documents: int
) -> DataFrame:
    prose = profiles.filter("name IS NOT NULL AND NOT base_failed AND n_words > 0")
    # As one string, the short words take far less room in the shuffle than as an array.
    prose = prose.selectExpr(
        "name",
        "digest",
        "n_words",
        "n_chars",
        "class_counts",
        "array_join(words, ' ') AS words",
    )
    counts = _explode_profile_counts(
        deduplicate_by_key(prose, "digest, name").withColumn(
            "words", array_remove(split("words", " "), "")
        )
    )
    counts = materialize(
        counts.groupBy("name", "word", "class", "permille").agg(
            F.sum("weight").alias("weight")
        )
    )

    medians = (
        counts.filter("class >= 0")
        .groupBy("name", "class")
        .agg(
            expr("percentile(permille, 0.5, weight) + 0.5 AS share"),
            F.sum("weight").alias("n_documents"),
        )
    )
    classes = medians.groupBy("name", "n_documents").agg(
        expr("array_sort(collect_list(struct(class, share))).share AS classes"),
        F.sum("share").alias("total"),
    )
    rank = expr("row_number() OVER (PARTITION BY name ORDER BY weight DESC, word)")
    common = (
        counts.filter("class < 0")
        .withColumn("rank", rank)
        .filter(col("rank") <= n_common_words)
    )
    words = common.groupBy("name").agg(
        expr("array_sort(collect_list(struct(rank, word, weight))) AS common")
    )
    return (
        classes.filter(col("n_documents") >= min_documents)
        .join(words, "name", "left")
        .selectExpr(
            "name",
            "n_documents",
            "coalesce(common.word, array()) AS common_words",
            f"transform(coalesce(common.weight, array()), weight -> weight / n_documents / {_FIXED_POINT_SCALE}) AS word_shares",
            "transform(classes, share -> share / total) AS class_shares",
        )
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    text: str = "text",
    language: str = "lang",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add measures of each whole text and the verdict ``kept``.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and ``SYMBOL`` characters.
    - ``n_dup_lines`` counts the lines with a word that equal an earlier line.
    - ``n_repeat_words`` counts the words in any three-word window that occurs more than once.
    - ``base_failed`` says that there are too few words or too many repeated ones.
    - ``reference`` is the language compared with: of all references, that whose common words in the text
      weigh most, on a tie the row's own. ``class_distance`` and ``word_distance`` are the distances.

    A null text counts as empty and fails the base rules. Rows that fail them have no reference. Nor do rows
    of a language without a credible one; their ``class_distance`` from the pooled reference decides. Repeated
    rows get the same verdict, the added columns replace their namesakes, and an empty table stays empty.
    """
    rows = wrap(docs, name=col(language).cast("string"), text=sanitize_text(text))
    return _evaluate_profiles(
        _with_class_counts(_with_base_rules(rows, rules)), references, rules
    )


def _evaluate_profiles(
    rows: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    references, pooled = _filter_outlier_references(references, rules)
    rows = _with_reference(rows, references)
    share = "(size(short) - size(array_remove(short, word))) / n_words"
    rows = with_columns_evaluated_once(
        rows, word_shares=f"transform(chosen.common_words, word -> {share})"
    )
    class_shares = expr("transform(class_counts, n -> try_divide(n, n_chars))")
    broad_shares = array(
        *[
            expr(f"try_divide({count}, n_chars)")
            for count in _broad_class_exprs("class_counts")
        ]
    )
    from_own = when(
        isnotnull("chosen"),
        _jensen_shannon_distance(class_shares, col("chosen.class_shares")),
    )
    rows = with_columns_evaluated_once(
        rows,
        class_distance=from_own.when(
            ~col("base_failed"), _jensen_shannon_distance(broad_shares, pooled)
        ),
        word_distance=_jensen_shannon_distance(
            _with_remainder("word_shares"), _with_remainder("chosen.word_shares")
        ),
    )

    def within(distance: str, limit: float, free_bins: Column, draws: str) -> Column:
        by_chance = try_divide(free_bins, 8 * math.log(2) * col(draws))
        return col(distance) ** 2 <= limit**2 + rules.noise * by_chance

    classes_alike = within(
        "class_distance",
        rules.max_class_distance,
        lit(len(CHARACTER_CLASSES)),
        "n_chars",
    )
    words_alike = within(
        "word_distance", rules.max_word_distance, size("word_shares"), "n_words"
    )
    kept = (
        ~col("base_failed")
        & classes_alike.eqNullSafe(True)
        & (isnull("chosen") | words_alike)
    )
    verdicts = rows.withColumns({"kept": kept, "reference": col("chosen.name")})
    return unwrap(
        verdicts,
        *_METRIC_COLUMNS,
        "kept",
        "reference",
        "class_distance",
        "word_distance",
    )


def _broad_class_exprs(histogram: str) -> list[str]:
    """SQL for each of the ``BROAD_CLASSES`` of a histogram of character classes."""
    return [
        " + ".join(f"{histogram}[{at}]" for at in places) for places in BROAD_CLASSES
    ]


def _filter_outlier_references(
    references: DataFrame, rules: QualityRules
) -> tuple[DataFrame, Column]:
    """The references that lie near the pooled one, and that."""
    shares = _broad_class_exprs("class_shares")
    usual = references.sparkSession.sql(
        f"VALUES {PRIOR_WEIGHT, *BROAD_CLASSES.values()}"
    )
    voices = references.selectExpr(
        "n_documents", *[f"{sql} AS p{at}" for at, sql in enumerate(shares)]
    ).union(usual)
    weights = voices.select(
        *[expr(f"percentile({name}, 0.5, n_documents)") for name in voices.columns[1:]]
    ).first()
    pooled = lit([weight / sum(weights) for weight in weights])
    return (
        references.filter(
            _jensen_shannon_distance(array(*map(expr, shares)), pooled)
            <= rules.max_class_distance
        ),
        pooled,
    )


def report_quality(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The rows of ``judge_quality`` without their text, under references learned from these same documents.

    Each text is measured once. The stored measures serve both for learning and for judging.
    """
    rows = wrap(docs, name=col(language).cast("string"), text=sanitize_text(text))
    rows = rows.select(*map(quoted, wrap(docs.drop(text)).columns), "name", "text")
    profiles = materialize(_build_profiles(rows, rules, MAX_WORD_LENGTH))
    return _evaluate_profiles(
        profiles, _learn_from_profiles(profiles, N_COMMON_WORDS, MIN_DOCUMENTS), rules
    )


def drop_low_quality(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The rows, unchanged, that ``judge_quality`` keeps under references learned from these same documents.

    Each text is measured once. Only the digests of the rejected ones are stored, and the rows are joined with those.
    """
    label = coalesce(text_digest(col(language).cast("string")), lit(b""))
    rows = wrap(
        docs,
        text=col(text),
        lang=col(language),
        case=concat(text_digest(sanitize_text(text)), label),
    )
    verdicts = report_quality(rows.select("text", "lang", "case"), rules=rules)
    rejected = with_join_hint(
        *materialize_with_count(verdicts.filter("NOT kept").select("case").distinct())
    )
    return unwrap(rows.join(rejected, "case", "left_anti"))


def _with_words(rows: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(rows, words=split_words("text")).withColumn(
        "n_words", size("words").cast("long")
    )


def _build_profiles(
    rows: DataFrame, rules: QualityRules, max_word_length: int
) -> DataFrame:
    """Replace ``text`` by its ``digest``, its measures and its ``words`` of up to ``max_word_length`` characters."""
    rows = _with_class_counts(
        _with_base_rules(
            with_columns_evaluated_once(rows, digest=text_digest(col("text"))), rules
        )
    )
    rows = with_columns_evaluated_once(
        rows, short=f"filter(words, word -> length(word) <= {max_word_length})"
    )
    return rows.drop("words", "lines").withColumnRenamed("short", "words")


def _explode_profile_counts(rows: DataFrame) -> DataFrame:
    """``name, word, class, permille, weight``: per text a row for each class, and of class -1 for each short word."""
    n_classes = len(CHARACTER_CLASSES) + 1
    items = f"posexplode(array_repeat('', {n_classes}) || words) AS (at, word)"
    listed = rows.selectExpr("name", "n_words", "n_chars", "class_counts", items)
    return listed.selectExpr(
        "name",
        "word",
        f"if(at < {n_classes}, at, -1) AS class",
        f"if(at < {n_classes}, 1000L * class_counts[at] div n_chars, 0L) AS permille",
        f"if(at < {n_classes}, 1L, {_FIXED_POINT_SCALE} div n_words) AS weight",
    )


def _with_base_rules(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``words`` and the measures taken on words and lines.

    Three-word windows are sorted as a hash packed with their position. The few that share a hash with a
    neighbour are sorted again as text, so the count is exact and takes n log n steps.
    """
    # Lambdas are interpreted. Slices and sorts are bound apart from them, and so are compiled.
    rows = with_columns_evaluated_once(
        _with_words(rows),
        seconds="slice(words, 2, size(words))",
        thirds="slice(words, 3, size(words))",
    )
    packed = (
        f"shiftleft(xxhash64(words[at], seconds[at], third), {_POSITION_BITS}) | at"
    )
    rows = with_columns_evaluated_once(
        rows, packed=f"transform(thirds, (third, at) -> {packed})"
    ).drop("seconds", "thirds")
    rows = with_columns_evaluated_once(rows, hashed="sort_array(packed)").drop("packed")
    rows = with_columns_evaluated_once(rows, following="slice(hashed, 2, size(hashed))")
    mask = f"{(1 << _POSITION_BITS) - 1}L"
    spare_bits = 64 - _POSITION_BITS
    both_positions = f"(own, next) -> if(next <= (own | {mask}), shiftleft(own, {spare_bits}) | (next & {mask}), 0L)"
    rows = with_columns_evaluated_once(
        rows, neighbours=f"zip_with(hashed, following, {both_positions})"
    ).drop("hashed", "following")
    rows = with_columns_evaluated_once(rows, twins="array_remove(neighbours, 0L)").drop(
        "neighbours"
    )
    unpacked = f"pair -> array(int(shiftrightunsigned(pair, {spare_bits})), int(pair & {mask}))"
    positions = f"array_distinct(flatten(transform(twins, {unpacked})))"
    spelled = (
        "struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS phrase, at)"
    )
    rows = with_columns_evaluated_once(
        rows, windows=f"sort_array(transform({positions}, at -> {spelled}))"
    ).drop("twins")
    equal = "filter(windows, (own, i) -> own.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase))"
    rows = with_columns_evaluated_once(rows, repeated=f"sort_array({equal}.at)").drop(
        "windows"
    )
    newly_covered = (
        "transform(repeated, (at, i) -> least(at - get(repeated, i - 1), 3))"
    )
    rows = with_columns_evaluated_once(
        rows, n_repeat_words=f"aggregate({newly_covered}, 0L, (total, n) -> total + n)"
    ).drop("repeated")

    rows = with_columns_evaluated_once(
        rows,
        lines=F.filter(
            split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
        ),
    )
    n_words, lines = col("n_words"), col("lines")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return rows.withColumns(
        {
            "n_words": n_words,
            "word_chars": length(array_join("words", "")).cast("long"),
            "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("long"),
            "base_failed": (n_words < rules.min_words) | too_repetitive,
        }
    )


def _with_class_counts(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``n_chars``, ``class_counts`` and ``n_symbols``.

    Each class is struck from what the classes before it left, so only the first reads the whole text. Plain
    spaces go beforehand, which spares the patterns a match for every word.
    """
    rows = with_columns_evaluated_once(
        rows, n_chars=length("text"), rest=replace("text", lit(" "))
    )
    rows = (
        rows.drop("text")
        .withColumnRenamed("rest", "text")
        .withColumn("left_0", length("text"))
    )
    for step, pattern in enumerate(CHARACTER_CLASSES.values(), 1):
        struck = with_columns_evaluated_once(
            rows, rest=regexp_replace("text", f"{pattern}+", "")
        )
        rows = (
            struck.drop("text")
            .withColumnRenamed("rest", "text")
            .withColumn(f"left_{step}", length("text"))
        )
    left = [col(f"left_{step}") for step in range(len(CHARACTER_CLASSES) + 1)]
    counts = {
        name: before - after
        for name, (before, after) in zip(CHARACTER_CLASSES, pairwise(left))
    }
    counts["white space"] += col("n_chars") - left[0]
    n_symbols = regexp_count("text", lit(SYMBOL_PATTERN)).cast("long")
    totals = {"class_counts": array(*counts.values(), left[-1]), "n_symbols": n_symbols}
    return rows.withColumns(totals).drop("text", *left)


def _with_reference(rows: DataFrame, references: DataFrame) -> DataFrame:
    """Add ``chosen``, the reference to compare with, if any. Of the ``words``, only the ``short`` ones stay."""
    longest = (
        "coalesce(max(array_max(transform(common_words, w -> octet_length(w)))), 0)"
    )
    references, totals = measured(
        references, n="count(*)", n_common="sum(size(common_words))", longest=longest
    )
    leading = [
        struct(
            *[
                lit(reference[field]).cast(kind).alias(field)
                for field, kind in _REFERENCE_FIELDS.items()
            ]
        )
        for reference in references.orderBy(desc("n_documents"), "name").take(
            N_TOP_LANGUAGES
        )
    ]
    own = references.select("name", struct(*_REFERENCE_FIELDS).alias("own"))
    comparable = expr(
        "NOT base_failed AND n_words > 0 AND (name IS NULL OR own IS NOT NULL)"
    )
    rows = with_columns_evaluated_once(
        rows, short=f"filter(words, w -> octet_length(w) <= {totals['longest']})"
    ).drop("words", "lines")
    options = ["own", *leading]
    if totals["n"] > len(leading):
        rows = _with_best_reference(rows, references, totals["n_common"])
        options = [*options, "best"]
    rows = rows.join(with_join_hint(own, totals["n"]), "name", "left")
    rows = with_columns_evaluated_once(
        rows, options=when(comparable, array_compact(array(*options)))
    )
    rows = with_columns_evaluated_once(
        rows, present="array_intersect(short, flatten(options.common_words))"
    )
    found = "zip_with(option.common_words, option.word_shares, (w, share) -> if(array_contains(present, w), share, 0))"
    rows = with_columns_evaluated_once(
        rows,
        matches=f"transform(options, option -> aggregate({found}, 0D, (total, share) -> total + share))",
    )
    chosen = (
        "get(options, CAST(array_position(matches, array_max(matches)) AS INT) - 1)"
    )
    return with_columns_evaluated_once(rows, chosen=chosen).drop(
        "own", "best", "options", "present", "matches"
    )


def _with_best_reference(
    rows: DataFrame, references: DataFrame, n_common: int
) -> DataFrame:
    """Add ``best``, the reference whose common words among the ``short`` ones weigh most, on a tie the largest."""
    rows = with_columns_evaluated_once(
        rows,
        wording=text_digest(expr("array_join(sort_array(array_distinct(short)), ' ')")),
    )
    wordings = deduplicate_by_key(
        rows.filter("NOT base_failed").select("wording", "short"), "wording"
    )
    used = wordings.selectExpr("wording", "explode(array_distinct(short)) AS word")
    common = references.selectExpr("*", "posexplode(common_words) AS (at, word)")
    common = common.selectExpr(
        "word", "name", "n_documents", "at", "word_shares[at] AS share"
    )
    # Summed in the order of the common words, as within a row, so that ties fall alike.
    weight = "aggregate(sort_array(collect_list(struct(at, share))).share, 0D, (total, share) -> total + share)"
    matches = used.join(with_join_hint(common, n_common), "word").groupBy(
        "wording", "name", "n_documents"
    )
    best = deduplicate_by_key(
        matches.agg(expr(f"{weight} AS weight")),
        "wording",
        "weight DESC, n_documents DESC, name",
    )
    best = best.select("wording", "name").join(
        with_join_hint(references, n_common), "name"
    )
    return rows.join(
        materialize(best.select("wording", struct(*_REFERENCE_FIELDS).alias("best"))),
        "wording",
        "left",
    )


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _with_remainder(shares: str) -> Column:
    return array_append(shares, greatest(1 - _array_sum(shares), lit(0.0)))


def _jensen_shannon_distance(first: Column, second: Column) -> Column:
    """The Jensen-Shannon distance of two histograms that each sum to 1, with logarithms to base 2."""

    def term(share: Column, other: Column) -> Column:
        return when(share > 0, share * log2(2 * share / (share + other))).otherwise(0.0)

    return sqrt(
        F.abs(
            _array_sum(
                zip_with(first, second, lambda p, q: (term(p, q) + term(q, p)) / 2)
            )
        )
    )
