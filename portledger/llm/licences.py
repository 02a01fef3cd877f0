"""Licence detection: logistic regression predicts each paragraph's licence family, and template matching confirms it.

The classifier is fitted with Spark ML on a bounded set of examples. Its sparse weights are then compiled into a
single column expression, so the scan runs in the JVM, reads each text once and needs no shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    exists,
    exp,
    explode,
    expr,
    lit,
    log,
    lower,
    percentile,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from portledger.llm.frames import (
    nested_literal,
    literal_dataframe,
    pack_row,
    unpack_row,
)
from portledger.llm.licence_notices import (
    NOTICE_SUFFIXES,
    STOP_WORDS,
    NOTICE_PREFIXES,
    HARD_NEGATIVES,
    NOTICES,
)
from portledger.scratch import materialize

UNKNOWN = "unknown"

_VARIANTS_PER_TEMPLATE = 24
_TEMPERATURES = [2 ** (step / 4) for step in range(-4, 9)]
# Spark map lookups are linear scans, so the weights are hash-partitioned into this many small maps.
_WEIGHT_BUCKETS = 256


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier with one weight per family for each unigram or bigram, and each family's template bigrams."""

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: dict[str, list[list[str]]]
    temperature: float = 1.0
    threshold: float = 0.5


def scan_licences(
    documents_df: DataFrame,
    model: LicenceModel,
    min_similarity: float = 0.6,
    text: str = "text",
    paragraph_break: str = "\n",
) -> DataFrame:
    """Classify every paragraph of each text by licence family. `paragraph_break` is a regular expression.

    All rows are returned, with these columns added or overwritten:
    - `notices`: each paragraph not classified as `unknown`, with its 1-based index, its `family`, the calibrated
      `probability`, its `similarity` (the fraction of a template's bigrams it contains) and `confirmed` (whether
      the similarity reaches `min_similarity`);
    - `licences`: the confirmed families, sorted;
    - `licence`: the family of the most similar confirmed notice (the earliest on a tie), or `unknown` if there is none.

    A null or empty text has no notices.
    """
    paragraph_words = transform(_split_paragraphs(col(text), paragraph_break), _words)
    candidates = transform(
        paragraph_words,
        lambda words, index: struct(
            (index + 1).alias("paragraph"), words.alias("words")
        ),
    )
    # Skip paragraphs with no vocabulary word: their logits equal the intercepts, which never exceed the threshold.
    unigrams = sorted(ngram for ngram in model.weights if " " not in ngram)
    candidates = F.filter(
        candidates, lambda x: exists(x["words"], lambda word: word.isin(unigrams))
    )
    for name, value_fn in (
        ("grams", lambda x: _ngrams(x["words"])),
        ("logits", lambda x: _logits(x["grams"], model)),
        ("odds", lambda x: _softmax_numerators(x["logits"], lit(model.temperature))),
        ("probability", lambda x: _max_known_probability(x["odds"])),
    ):
        candidates = _with_field(candidates, name, value_fn)
    candidates = F.filter(candidates, lambda x: x["probability"] > model.threshold)
    for name, value_fn in (
        (
            "family",
            lambda x: lit(model.families)[
                array_position(x["odds"], array_max(x["odds"])) - 1
            ],
        ),
        ("similarity", lambda x: _template_similarity(x["grams"], x["family"], model)),
        ("confirmed", lambda x: x["similarity"] >= min_similarity),
    ):
        candidates = _with_field(candidates, name, value_fn)
    notices = transform(
        candidates, lambda x: x.dropFields("words", "grams", "logits", "odds")
    )

    confirmed = expr("filter(notices, notice -> notice.confirmed)")
    rank_keys = transform(
        confirmed,
        lambda x: struct(x["similarity"], -x["paragraph"], x["family"].alias("family")),
    )
    return unpack_row(
        pack_row(documents_df, notices=notices),
        {
            "licence": coalesce(array_max(rank_keys)["family"], lit(UNKNOWN)),
            "licences": sort_array(array_distinct(confirmed["family"])),
            "notices": col("notices"),
        },
    )


def _with_field(structs: Column, name: str, value_fn) -> Column:
    return transform(structs, lambda x: x.withField(name, value_fn(x)))


def _split_paragraphs(text: Column, paragraph_break: str) -> Column:
    return split(coalesce(text.cast("string"), lit("")), paragraph_break)


def _words(paragraph: Column) -> Column:
    normalized = F.replace(lower(paragraph), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return array_compact(
        zip_with(
            words, next_words, lambda word, next_word: concat(word, lit(" "), next_word)
        )
    )


def _ngrams(words: Column) -> Column:
    return array_distinct(concat(words, _bigrams(words)))


def _logits(ngrams: Column, model: LicenceModel) -> Column:
    buckets = [{} for _ in range(_WEIGHT_BUCKETS)]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % _WEIGHT_BUCKETS][ngram] = weights
    lookup = nested_literal(buckets, "array<map<string, array<double>>>")
    weight_rows = transform(
        ngrams,
        lambda ngram: try_element_at(
            lookup[(crc32(ngram) % _WEIGHT_BUCKETS).cast("int")], ngram
        ),
    )
    intercepts = nested_literal(model.intercepts, "array<double>")
    return aggregate(
        array_compact(weight_rows),
        intercepts,
        lambda acc, row: zip_with(acc, row, lambda a, b: a + b),
    )


def _softmax_numerators(logits: Column, temperature: Column) -> Column:
    return transform(
        logits, lambda logit: exp((logit - array_max(logits)) / temperature)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _max_known_probability(exp_logits: Column) -> Column:
    """Return the highest probability among the families, excluding `unknown` (the first element)."""
    return array_max(F.slice(exp_logits, 2, size(exp_logits))) / _array_sum(exp_logits)


def _template_similarity(ngrams: Column, family: Column, model: LicenceModel) -> Column:
    templates = nested_literal(model.templates, "map<string, array<array<string>>>")[
        family
    ]
    return array_max(
        transform(
            templates,
            lambda bigrams: size(array_intersect(ngrams, bigrams)) / size(bigrams),
        )
    )


def train_licence_model(
    documents_df: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_background: int = 2_000,
    max_false_positive_rate: float = 0.005,
    text: str = "text",
    paragraph_break: str = "\n",
) -> LicenceModel:
    """Fit a model on augmented `notices`, hard negatives and up to `max_background` paragraphs of `documents_df`.

    A quarter of the examples is held out for calibration. The temperature maximises the holdout likelihood, and the
    threshold is set so that at most `max_false_positive_rate` of the unknown paragraphs are assigned a family.
    """
    spark = documents_df.sparkSession
    families = [UNKNOWN, *sorted(notices)]
    seed_rows = [
        {"label": label, "wording": wording}
        for label, family in enumerate(families)
        for wording in (notices[family] if label else HARD_NEGATIVES)
    ]
    seed_df = literal_dataframe(
        spark, seed_rows, "label int, wording string"
    ).withColumn("words", _words(col("wording")))
    template_rows = (
        seed_df.filter("label > 0")
        .select("label", "words", array_distinct(_bigrams(col("words"))))
        .collect()
    )
    templates = {family: [] for family in notices}
    for label, words, bigrams in template_rows:
        templates[families[label]].append(bigrams or words)
    ngrams = {ngram for _, words, bigrams in template_rows for ngram in words + bigrams}
    vocabulary = sorted(
        ngram for ngram in ngrams if not STOP_WORDS.issuperset(ngram.split())
    )

    background_df = _sample_background(
        documents_df.select(col(text).alias("text")),
        paragraph_break,
        max_background,
        vocabulary,
    )
    examples_df = materialize(_augment_templates(seed_df).unionByName(background_df))
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    examples_df = vectorizer.transform(
        examples_df.coalesce(1).sortWithinPartitions("lot")
    )
    is_holdout = pmod("lot", lit(4)) == 0
    lr = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    lr_model = lr.fit(examples_df.filter(~is_holdout))

    weights = dict(
        zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(3).tolist())
    )
    model = LicenceModel(
        families,
        weights,
        lr_model.interceptVector.toArray().round(3).tolist(),
        templates,
    )
    predictions_df = lr_model.transform(examples_df.filter(is_holdout)).withColumn(
        "logits", vector_to_array("rawPrediction")
    )
    return _calibrate(model, predictions_df, max_false_positive_rate)


def _augment_templates(seed_df: DataFrame) -> DataFrame:
    """Generate variants of each seed example by adding prefixes and suffixes and dropping some of its n-grams."""
    variants_df = seed_df.withColumn(
        "variant", explode(sequence(lit(1), lit(_VARIANTS_PER_TEMPLATE)))
    )
    variants_df = variants_df.withColumn("lot", xxhash64("wording", "variant"))
    prefix = lit(list(NOTICE_PREFIXES))[pmod(F.hash("lot"), len(NOTICE_PREFIXES))]
    suffix = lit(list(NOTICE_SUFFIXES))[
        pmod(F.hash("lot", "variant"), len(NOTICE_SUFFIXES))
    ]
    variants_df = variants_df.withColumn(
        "words", _words(concat_ws(" ", prefix, "wording", suffix))
    )
    ngrams = F.filter(
        _ngrams(col("words")), lambda ngram: pmod(F.hash("lot", ngram), 6) > 0
    )
    return variants_df.select("lot", "label", ngrams.alias("grams"))


def _sample_background(
    texts_df: DataFrame, paragraph_break: str, sample_size: int, vocabulary: list[str]
) -> DataFrame:
    """Take one paragraph from each text in a bounded sample and label it `unknown`, dropping likely notices."""
    sampled_df = texts_df.withColumn("lot", pmod(xxhash64("text"), lit(2**53)))
    sampled_df = sampled_df.filter(
        col("lot") < 2**53 * sample_size / max(texts_df.count(), 1)
    )
    sampled_df = sampled_df.select(
        "lot", _split_paragraphs(col("text"), paragraph_break).alias("paragraphs")
    )
    sampled_df = sampled_df.select(
        "lot",
        _words(expr("paragraphs[pmod(hash(lot), size(paragraphs))]")).alias("words"),
    )
    ngrams = array_intersect(
        nested_literal(vocabulary, "array<string>"), _ngrams(col("words"))
    )
    negatives_df = (
        sampled_df.select("lot", lit(0).alias("label"), ngrams.alias("grams"))
        .distinct()
        .orderBy("lot")
        .limit(sample_size)
    )
    return negatives_df.filter("size(filter(grams, gram -> contains(gram, ' '))) < 2")


def _calibrate(
    model: LicenceModel, predictions_df: DataFrame, max_false_positive_rate: float
) -> LicenceModel:
    trials_df = predictions_df.withColumn("temperature", explode(lit(_TEMPERATURES)))
    trials_df = trials_df.withColumn(
        "odds", _softmax_numerators(col("logits"), col("temperature"))
    )
    negative_score = when(col("label") == 0, _max_known_probability(col("odds")))
    metrics_df = trials_df.groupBy("temperature").agg(
        F.sum(log(expr("odds[label]") / _array_sum(col("odds")))).alias("likelihood"),
        percentile(negative_score, 1 - max_false_positive_rate).alias("threshold"),
    )
    best = max(
        metrics_df.collect(), key=lambda trial: (trial.likelihood, trial.temperature)
    )
    exp_intercepts = [
        math.exp(intercept / best.temperature) for intercept in model.intercepts
    ]
    return replace(
        model,
        temperature=best.temperature,
        threshold=max(
            0.5, best.threshold, max(exp_intercepts[1:]) / sum(exp_intercepts)
        ),
    )
