"""Detect PII with weak supervision, using only built-in DataFrame functions.

Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on them. The
votes are weighted by labeler reliabilities estimated from the corpus, then used to train a
classifier on span shape and context words. Texts are scanned once; only votes and features are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starloom.llm.corpus import Corpus, read_table
from starloom.llm.pii_labelers import (
    FINDERS,
    LABELERS,
    lookup_by_finder,
    is_valid,
    labeler_votes,
)
from starloom.llm.weak_supervision import (
    feature_index,
    fit_reliabilities,
    sigmoid,
    vote_log_odds,
    with_classifier_log_odds,
)
from starloom.sources.scratch import stored_step

THRESHOLD = 0.5
BASE_KINDS = tuple(finder.kind for finder in FINDERS if finder.base)

_CONTEXT_CHARACTERS = 40


def detect_pii(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, sorted by start offset.

    A span has ``kind``, ``start``, ``end`` (zero-based code point offsets, end exclusive), ``base``
    and ``score``. Base spans are valid emails, IP addresses, card numbers and international phone
    numbers; they are always reported, even when different kinds overlap. The classifier adds names,
    street addresses, national phone numbers, social security numbers, IBANs and obfuscated emails
    that score above ``threshold`` and overlap neither a base span nor an earlier classifier span.

    Null and empty texts have no spans. Duplicate rows each get their own spans. See ``corpus`` for
    the handling of null ids, extra columns and empty tables.
    """
    corpus = Corpus.of(docs)
    span = struct("kind", "start", "end", "base", "score").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "finder", span)))["span"]
    spans = _accepted(corpus, threshold).groupBy("row").agg(sorted_spans.alias("spans"))
    docs_with_spans = corpus.ids.join(spans, "row", "left")
    return docs_with_spans.select("doc_id", coalesce("spans", array()).alias("spans"))


@stored_step
def _accepted(corpus: Corpus, threshold: float) -> DataFrame:
    candidates = _voted_candidates(corpus)
    label_log_odds = vote_log_odds(
        fit_reliabilities(candidates, "finder", LABELERS), "finder", LABELERS
    )
    scored = with_classifier_log_odds(
        candidates.withColumn("voted", label_log_odds), "voted", _span_features()
    )

    # The classifier's log-odds replace the label model's uniform prior.
    scored = scored.withColumn("score", sigmoid(col("learned") + col("voted")))
    is_non_base = ~lookup_by_finder(lambda finder: lit(finder.base))
    spans = scored.filter(col("base") | (is_non_base & (col("score") > threshold)))
    return _drop_overlapping_spans(
        spans.select("row", "finder", "kind", "start", "end", "base", "score")
    )


@stored_step
def _voted_candidates(corpus: Corpus) -> DataFrame:
    """Return every finder's matches with their offsets, labeler votes and features.

    Spark does not return match offsets, so each end offset is computed as a running sum of the
    lengths of the matches and the gaps between them.
    """
    derived_columns = {
        "kind": lookup_by_finder(lambda finder: lit(finder.kind)),
        "base": lookup_by_finder(lambda finder: lit(finder.base)) & col("valid"),
        "length": length("span"),
        **labeler_votes(),
        **_span_features(),
    }
    candidates = _find_candidates(corpus.texts).withColumn(
        "valid", lookup_by_finder(is_valid)
    )
    cumulative_window = Window.partitionBy("row", "finder").orderBy("number")
    return (
        candidates.withColumns(derived_columns)
        .drop("before", "span", "after")
        .withColumn("end", F.sum(col("gap") + col("length")).over(cumulative_window))
        .withColumn("start", col("end") - col("length"))
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Extract each finder's matches with context, splitting on its pattern to get the gaps."""
    hint_columns = {finder.hint: f"hint_{i}" for i, finder in enumerate(FINDERS)}
    texts = texts.withColumns(
        {name: col("text").rlike(hint) for hint, name in hint_columns.items()}
    )
    matches, gaps = {}, {}
    for i, finder in enumerate(FINDERS):
        extracted = regexp_extract_all("text", lit(finder.pattern), 0)
        matches[f"matches_{i}"] = when(
            col(hint_columns[finder.hint]), extracted
        ).otherwise(array())
        gaps[f"gaps_{i}"] = when(
            size(f"matches_{i}") > 0, split("text", finder.pattern)
        )
    all_matches = concat(*map(_matches_in_context, range(len(FINDERS))))
    return (
        texts.withColumns(matches).withColumns(gaps).select("row", inline(all_matches))
    )


def _matches_in_context(finder: int) -> Column:
    gaps = col(f"gaps_{finder}")
    context_length = lit(_CONTEXT_CHARACTERS)
    return transform(
        f"matches_{finder}",
        lambda span, match_index: struct(
            lit(finder).alias("finder"),
            match_index.alias("number"),
            length(gaps[match_index]).alias("gap"),
            right(gaps[match_index], context_length).alias("before"),
            span.alias("span"),
            left(gaps[match_index + 1], context_length).alias("after"),
        ),
    )


def _span_features() -> dict[str, Column]:
    """Build the classifier features: span shape, previous word, next word and first word."""
    shape = col("span")
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]+", "0")):
        shape = regexp_replace(shape, pattern, replacement)
    features = {
        "shape": shape,
        "word_before": lower(regexp_extract("before", r"(\p{L}+)\P{L}*\z", 1)),
        "word_after": lower(regexp_extract("after", r"\p{L}+", 0)),
        "first_word": lower(regexp_extract("span", r"\p{L}+", 0)),
    }
    return {name: feature_index("finder", value) for name, value in features.items()}


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop non-base spans that start inside another span or overlap a later base span."""
    doc_window = Window.partitionBy("row")
    preceding_rows = (Window.unboundedPreceding, -1)
    asc_window = doc_window.orderBy("start", "finder").rowsBetween(*preceding_rows)
    desc_window = doc_window.orderBy(desc("start"), desc("finder")).rowsBetween(
        *preceding_rows
    )
    overlaps_previous = F.max("end").over(asc_window) > col("start")
    overlaps_next_base = F.min(when(col("base"), col("start"))).over(desc_window) < col(
        "end"
    )
    flagged = spans.withColumn("overlaps", overlaps_previous | overlaps_next_base)
    return flagged.filter("base OR overlaps IS NOT TRUE").drop("overlaps")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in all documents and count each document's base spans by kind."""
    base_spans = F.filter("spans", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
