"""PII detection with weak supervision.

No hand-labelled spans are needed. Regex, gazetteer and context labelers vote on every candidate in
the corpus. Expectation-maximisation estimates each labeler's reliability from their agreement. The
reliabilities turn the votes into soft labels, which are used to train a span classifier. See Dawid
and Skene, "Maximum likelihood estimation of observer error-rates using the EM algorithm", 1979, and
Ratner et al., "Data programming", NeurIPS 2016.
"""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import select_id_and_text
from daybook.llm.pii_candidates import (
    KINDS,
    STRICT_KINDS,
    candidate_spans,
    is_valid,
    labelers,
)
from daybook.operators.frames import literal_frame
from daybook.session import Materializer, materialize, scratch_tables

HASHED_FEATURES = 2**14
# Prior on labeler reliability, as pseudo-counts of correct votes and total votes.
PRIOR_RIGHT, PRIOR_VOTES = 17, 20
_EM_STEPS = 200


def find_personal_data(
    documents: DataFrame, *, threshold: float = 0.6, training_spans: int = 100_000
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full text.

    Valid e-mail addresses, IP addresses, card numbers and international phone numbers are always
    included and marked ``certain``. Other candidates are included if their predicted
    ``probability`` is at least ``threshold``; those that resemble the four kinds above but fail
    validation get a kind such as ``card_like``. Spans are sorted by start and then by kind. Labeler
    reliabilities are estimated over the whole corpus, and the classifier is trained on a sample of
    up to roughly ``training_spans`` candidates.

    Null or empty text has no spans. Duplicate rows and rows with a null id each get their own
    output row, and empty input produces an empty result.
    """
    extracted = select_id_and_text(documents).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        candidate_spans(F.col("text")).alias("candidates"),
    )
    with scratch_tables(documents.sparkSession, "personal-data") as store:
        extracted = store(extracted)
        candidates = extracted.select("row", F.inline("candidates"))
        candidate_votes = store(
            candidates.select(
                *("row", "start", "end", "kind"),
                is_valid().alias("certain"),
                F.array(*labelers().values()).alias("votes"),
                _candidate_features().alias("traits"),
            )
        )
        scored = _classify_candidates(candidate_votes, training_spans, store)
        accepted = scored.filter(F.col("certain") | (F.col("probability") >= threshold))
        spans = accepted.groupBy("row").agg(
            F.sort_array(F.collect_list(_build_span())).alias("spans")
        )
        joined = extracted.join(spans, "row", "left")
        result = joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))
        return materialize(result, "personal-data")


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and their counts.

    Only candidates with at least two votes are informative. Estimates are clipped so that no
    labeler is worse than chance.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(_EM_STEPS):
        posterior = soft_labels(votes, reliabilities)[:, None]
        correct_votes = counts @ (
            (votes == 1) * posterior + (votes == -1) * (1 - posterior)
        )
        total_votes = counts @ (votes != 0)
        reliabilities = (
            (correct_votes + PRIOR_RIGHT) / (total_votes + PRIOR_VOTES)
        ).clip(min=0.5)
    return reliabilities


def soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that the candidate is PII for each row of votes."""
    return 1 / (1 + np.exp(-votes @ np.log(reliabilities / (1 - reliabilities))))


def _classify_candidates(
    candidates: DataFrame, training_spans: int, store: Materializer
) -> DataFrame:
    """Train a classifier on soft labels and add its predicted ``probability`` to each candidate."""
    # Safe to collect: there are at most 3 ** labelers vote patterns, regardless of corpus size.
    with_votes = candidates.filter(F.exists("votes", lambda vote: vote != 0))
    patterns = sorted(with_votes.groupBy("votes").count().collect())
    if not patterns:
        return candidates.withColumn("probability", F.lit(0.5))
    votes, counts = map(np.array, zip(*patterns))
    labels = soft_labels(votes, estimate_reliabilities(votes, counts))
    # Stratify the sample equally across vote patterns so that rare ones are learned too.
    sample_fractions = (training_spans / len(patterns) / counts).clip(max=1)
    rows = zip(votes.tolist(), labels.tolist(), sample_fractions.tolist())
    pattern_labels = literal_frame(
        candidates.sparkSession,
        (dict(zip(("votes", "personal", "share"), row)) for row in rows),
        "votes array<int>, personal double, share double",
    )
    uniform_hash = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(2**40)) / 2**40
    sample = candidates.join(F.broadcast(pattern_labels), "votes").filter(
        uniform_hash < F.col("share")
    )
    weights = F.posexplode(F.array(1 - F.col("personal"), "personal")).alias(
        "label", "weight"
    )
    examples = sample.select("votes", "traits", weights).groupBy(
        "votes", "traits", "label"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        probabilityCol="chances",
        regParam=0.3 / float(counts @ sample_fractions),
        fitIntercept=False,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = estimator.fit(
        _with_features(store(examples.agg(F.sum("weight").alias("weight"))))
    )
    scored = model.transform(_with_features(candidates))
    return scored.select(
        *candidates.columns, vector_to_array(F.col("chances"))[1].alias("probability")
    )


def _candidate_features() -> Column:
    """Build the non-vote features: kind, word shape, first and last words, and context words."""
    shape = F.col("value")
    for pattern, symbol in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\d", "9")):
        shape = F.regexp_replace(shape, pattern, symbol)
    first_word = r"(\pL+|\d\d?)"
    last_word = r"(?<!\pL)(\pL++)\PL*+$"
    features = {
        "kind": F.lit(""),
        "shape": shape,
        "opening": F.regexp_extract("value", first_word, 1),
        "closing": F.regexp_extract("value", last_word, 1),
        "previous": F.regexp_extract(F.lower("before"), last_word, 1),
        "following": F.regexp_extract(F.lower("after"), first_word, 1),
    }
    return F.struct(
        *(
            F.concat_ws(" ", "kind", feature).alias(name)
            for name, feature in features.items()
        )
    )


def _with_features(df: DataFrame) -> DataFrame:
    inputs = {
        f"trait_{name}": F.col("traits")[name] for name in df.select("traits.*").columns
    }
    inputs |= {name: F.col("votes")[i] for i, name in enumerate(labelers())}
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(df.withColumns(inputs))


def _build_span() -> Column:
    kind = F.col("kind")
    failed_validation = kind.isin(*STRICT_KINDS) & ~F.col("certain")
    return F.struct(
        "start",
        F.array_position(F.lit(list(KINDS)), kind).alias("rule"),
        "end",
        F.when(failed_validation, F.concat(kind, F.lit("_like")))
        .otherwise(kind)
        .alias("kind"),
        "certain",
        "probability",
    )
