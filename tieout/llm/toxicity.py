"""Score documents for categories of unwanted content with a classifier chain.

There is one linear model per category. The models run in order, and each uses the probabilities of
the preceding models as well as the text features. Training uses out-of-fold probabilities, with the
document held out of both term selection and fitting. This prevents label leakage, which would make
a model rely too heavily on its predecessors.

Training uses a bounded sample of labelled documents; scoring covers the full text of every row
without a shuffle. Rows are scored independently, regardless of id, and an empty text scores as one
with no vocabulary terms. In training, texts are deduplicated and null labels are treated as
unknown. A category with no positive examples has probability 0.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tieout.llm.logistic import fit_logistic, probabilities
from tieout.llm.support.columns import doc_id, text_bytes
from tieout.llm.support.steps import stored_briefly
from tieout.llm.support.tasks import (
    chunks,
    flatten_bytes,
    list_array,
    map_chunks,
    prepare_session,
)
from tieout.llm.terms import Words

# Minimum likelihood-ratio statistic for a term's association with a category to be significant.
_MIN_EVIDENCE = 12
# Term counts are stored as uint8. The derived feature saturates well below this cap.
_MAX_COUNT = 255
_UNKNOWN = -1
_NO_FOLD = -1
_FEATURE_SCHEMA = "digest long, fold int, labels array<int>, words long, style array<double>, counts binary"


@dataclass(frozen=True)
class ChainStage:
    """A single model in a classifier chain. Predicts 0 if it has no weights.

    Attributes:
        columns: Vocabulary indices of the model's terms.
        weights: Coefficients for the terms, preceding probabilities, style, length and intercept.
        uses_style: Whether the model uses the style features.
    """

    columns: list[int]
    weights: list[float] | None
    uses_style: bool = False

    @classmethod
    def fit(
        cls, columns: list[int], inputs: _TextFeatures, labels: np.ndarray
    ) -> ChainStage:
        """Fit on labelled rows, using style features only if they significantly reduce the loss."""
        if not (labels == 1).any():
            return cls([], None)
        labelled = labels != _UNKNOWN
        (base_weights, base_loss), (style_weights, style_loss) = (
            fit_logistic(
                inputs.features(columns, style)[labelled],
                labels[labelled],
                len(columns),
            )
            for style in (False, True)
        )
        if 2 * (base_loss - style_loss) > _MIN_EVIDENCE * (
            len(style_weights) - len(base_weights)
        ):
            return cls(columns, style_weights.tolist(), uses_style=True)
        return cls(columns, base_weights.tolist())

    def predict(self, inputs: _TextFeatures) -> np.ndarray:
        """Return the probability of the category for each row."""
        if self.weights is None:
            return np.zeros(len(inputs.words))
        features = inputs.features(self.columns, self.uses_style)
        return probabilities(features, np.array(self.weights))


@dataclass(frozen=True)
class ClassifierChain:
    """A trained classifier chain. Its size is bounded by the number of terms per model."""

    categories: list[str]
    terms: list[str]
    links: list[ChainStage]

    def probabilities(self) -> Column:
        """Return an array column of per-category probabilities for the ``text`` column."""

        def score_batch(texts: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": texts})
            scores = [self._predict(chunk["text"]) for chunk in chunks([batch])]
            return list_array(
                np.concatenate(scores).ravel(), np.full(len(texts), len(self.links))
            )

        return arrow_udf(score_batch, "array<double>")(text_bytes())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and one ``<category>_probability`` per category for every row."""
        prepare_session(docs.sparkSession)
        scored = docs.select(doc_id(), self.probabilities().alias("all"))
        result = scored.select(
            "doc_id", *(col("all")[i] for i in range(len(self.links)))
        )
        return result.toDF(
            "doc_id", *(f"{category}_probability" for category in self.categories)
        )

    def drop_flagged(
        self, docs: DataFrame, category: str, threshold: float = 0.5
    ) -> DataFrame:
        """Drop rows whose probability of ``category`` exceeds ``threshold``."""
        prepare_session(docs.sparkSession)
        return docs.filter(
            self.probabilities()[self.categories.index(category)] <= threshold
        )

    def to_json(self) -> str:
        """Serialize the chain to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ClassifierChain:
        """Deserialize a chain from the output of ``to_json``."""
        fields = json.loads(text)
        return cls(
            **{**fields, "links": [ChainStage(**stage) for stage in fields["links"]]}
        )

    def _predict(self, texts: pa.Array) -> np.ndarray:
        inputs = _TextFeatures.of(texts, self.terms)
        for stage in self.links:
            inputs.earlier.append(stage.predict(inputs))
        return np.column_stack(inputs.earlier)


@dataclass(frozen=True)
class _TextFeatures:
    """Model inputs for a batch of texts: term counts, lengths, style and earlier probabilities."""

    counts: np.ndarray
    words: np.ndarray
    style: np.ndarray
    earlier: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, terms: list[str]) -> _TextFeatures:
        words = Words(texts)
        counts = np.minimum(words.counts(pa.array(terms, pa.string())), _MAX_COUNT)
        return cls(counts.astype(np.uint8), words.per_text, words.style(), [])

    def features(self, columns: list[int], with_style: bool) -> np.ndarray:
        """Build the feature matrix. Term features are 1 for one occurrence and saturate below 3."""
        counts = self.counts[:, columns].astype(np.float64)
        length = np.log1p(self.words) / 5 - 1
        intercept = np.ones(len(self.words))
        style = [self.style] if with_style else []
        term_features = 3 * counts / (2 + counts)
        return np.column_stack(
            [term_features, *self.earlier, *style, length, intercept]
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_labelled_rows: int = 10_000,
    folds: int = 3,
    terms_per_model: int = 400,
) -> ClassifierChain:
    """Train a classifier chain over ``categories``, in the given order.

    Term counting and feature selection run in Spark. Only counts of the selected terms are
    collected to the driver: at most ``max_labelled_rows * terms_per_model`` bytes per model.

    Args:
        docs: The input documents.
        labels: ``doc_id`` and a 0/1 or boolean column per category.
        categories: Label columns. Each model uses the predictions for the preceding ones.
        max_labelled_rows: Maximum number of labelled rows to train on, sampled by id hash.
        folds: Number of folds for the out-of-fold probabilities.
        terms_per_model: Maximum number of terms per model.
    """
    if not categories or folds < 2:
        raise ValueError("A chain needs at least one category and two folds")
    # The last stage feeds no other stage, so it needs no out-of-fold models.
    last_index = len(categories) - 1
    model_keys = [
        (i, fold) for i in range(last_index) for fold in (*range(folds), _NO_FOLD)
    ]
    model_keys.append((last_index, _NO_FOLD))

    examples = _build_training_examples(
        docs, labels, categories, max_labelled_rows, folds
    )
    with stored_briefly(examples, "examples") as examples:
        terms_by_model = _select_terms(examples, model_keys, terms_per_model)
        terms = sorted(
            {term for model_terms in terms_by_model.values() for term in model_terms}
        )
        features_df = map_chunks(
            examples, partial(_count_terms, terms), _FEATURE_SCHEMA
        )
        table = features_df.toArrow().sort_by("digest")
    if not len(table):
        return ClassifierChain(
            list(categories), [], [ChainStage([], None)] * len(categories)
        )

    counts = flatten_bytes(table["counts"].combine_chunks())[0].reshape(
        len(table), len(terms)
    )
    targets, style = (np.array(table[name].to_pylist()) for name in ("labels", "style"))
    inputs = _TextFeatures(counts, table["words"].to_numpy(), style, [])
    fold_ids = table["fold"].to_numpy()
    stages, out_of_fold = [], np.zeros(len(table))
    for i, held_out in model_keys:
        columns = sorted(map(terms.index, terms_by_model.get((i, held_out), [])))
        stage = ChainStage.fit(
            columns, inputs, np.where(fold_ids == held_out, _UNKNOWN, targets[:, i])
        )
        if held_out == _NO_FOLD:
            stages.append(stage)
            inputs.earlier.append(out_of_fold)
        else:
            out_of_fold = np.where(
                fold_ids == held_out, stage.predict(inputs), out_of_fold
            )
    return ClassifierChain(list(categories), terms, stages)


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    folds: int,
) -> DataFrame:
    """Return ``text, labels, digest, fold`` for each distinct text in the labelled sample."""
    int_labels = (labels[name].cast("boolean").cast("int") for name in categories)
    label_cols = [coalesce(label, lit(_UNKNOWN)) for label in int_labels]
    sample = (
        labels.select(doc_id(), array(*label_cols).alias("labels"))
        .filter(array_max("labels") != _UNKNOWN)
        .orderBy(xxhash64("doc_id"), "labels")
        .limit(max_rows)
    )
    max_labels = array(*(F.max(col("labels")[i]) for i in range(len(categories))))
    return (
        docs.select(doc_id(), text_bytes())
        .join(broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(max_labels.alias("labels"))
        .withColumn("digest", xxhash64("text"))
        .withColumn("fold", pmod("digest", lit(folds)).cast("int"))
    )


def _select_terms(
    examples: DataFrame, model_keys: list[tuple[int, int]], max_terms: int
) -> dict[tuple[int, int], list[str]]:
    """Select the top positively associated terms by G statistic, per category and held-out fold."""

    def count_docs(category_index: int, held_out: int, label: int) -> Column:
        condition = (col("fold") != held_out) & (col("labels")[category_index] == label)
        return coalesce(F.sum(when(condition, col("holders"))), lit(0))

    class_counts = [count_docs(*key, label) for key in model_keys for label in (1, 0)]
    class_sizes = examples.withColumn("holders", lit(1)).agg(*class_counts).first()
    contingency_tables = [
        struct(
            lit(i).alias("model"),
            *(
                class_counts[2 * i + j].alias(name)
                for j, name in enumerate(("hits", "misses"))
            ),
            *(
                lit(class_sizes[2 * i + j]).alias(name)
                for j, name in enumerate(("yes", "no"))
            ),
        )
        for i in range(len(model_keys))
    ]
    schema = "term string, fold int, labels array<int>, holders long"
    rank_window = Window.partitionBy("model").orderBy(desc("evidence"), "term")
    top_terms = (
        map_chunks(examples, _count_document_frequencies, schema)
        .groupBy("term")
        .agg(array(*contingency_tables).alias("tables"))
        .select("term", inline("tables"))
        .withColumn("evidence", _likelihood_ratio())
        .filter((col("evidence") >= _MIN_EVIDENCE) & expr("hits * no > misses * yes"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= max_terms)
        .groupBy("model")
        .agg(collect_list("term"))
    )
    return {model_keys[i]: terms for i, terms in top_terms.collect()}


def _likelihood_ratio() -> Column:
    """Compute a term's G statistic.

    The term occurs in ``hits`` of ``yes`` positive examples and ``misses`` of ``no`` negative ones.
    """

    def sum_xlogx(*counts: str) -> Column:
        return sum(expr(f"({count}) * ln(greatest({count}, 1))") for count in counts)

    cells = sum_xlogx("hits", "misses", "yes - hits", "no - misses", "yes + no")
    margins = sum_xlogx("yes", "no", "hits + misses", "yes + no - hits - misses")
    return 2 * (cells - margins)


def _count_document_frequencies(chunk: pa.RecordBatch) -> dict:
    """Count the documents containing each term, grouped by fold and labels."""
    first_row_by_key: dict[tuple, int] = {}
    keys = zip(chunk["fold"].to_pylist(), map(tuple, chunk["labels"].to_pylist()))
    group_ids = pa.array(
        [first_row_by_key.setdefault(key, row) for row, key in enumerate(keys)]
    )
    postings = Words(chunk["text"]).holdings()
    table = pa.table({"term": postings["term"], "row": group_ids.take(postings["row"])})
    table = table.group_by(["term", "row"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    term, row, count = (
        table[name].combine_chunks() for name in ("term", "row", "count_all")
    )
    group_cols = {name: chunk[name].take(row) for name in ("fold", "labels")}
    return {"term": term, **group_cols, "holders": count}


def _count_terms(terms: list[str], chunk: pa.RecordBatch) -> dict:
    inputs = _TextFeatures.of(chunk["text"], terms)
    return {
        **{name: chunk[name] for name in ("digest", "fold", "labels")},
        "words": inputs.words,
        "style": inputs.style.tolist(),
        "counts": [row.tobytes() for row in inputs.counts],
    }
