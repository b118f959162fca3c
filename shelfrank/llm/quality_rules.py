"""Rule-based quality filtering against per-language reference profiles.

Each document's character-class and common-word histograms are compared with every language's using
Jensen-Shannon distance. Short texts deviate more by chance, so the thresholds widen with the
sampling noise expected at the text's length. Below a minimum length, a histogram check is skipped.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import (
    Columns,
    with_kernel_columns,
    map_batches,
    sanitized_text,
)
from shelfrank.llm.kernels.characters import CHAR_CLASSES, get_char_class_table
from shelfrank.llm.kernels.histograms import (
    LanguageProfile,
    class_counts,
    jensen_shannon_distance,
    compute_text_statistics,
    compute_word_distances,
)
from shelfrank.llm.kernels.text import (
    LETTERS,
    TextBatch,
    limit_batch_bytes,
    combine_counts,
)
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.sources.scratch import stage

_RULE_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, nearest_language string, class_distance double,
    word_distance double"""

# Character-class fractions are quantised into this many steps.
_FRACTION_STEPS = 500


def build_language_references(
    docs: DataFrame,
    common_words: int = 20,
    min_words: int = 1_000,
    max_languages: int = 500,
) -> list[LanguageProfile]:
    """Build a reference profile for each ``lang`` from all its documents, largest language first.

    Each character class uses its median fraction, which is robust to junk and duplicate documents.
    Ties between words are broken lexicographically. A null ``lang`` is treated as its own language.
    Languages with fewer than `min_words` words, or outside the `max_languages` largest, get no
    profile.
    """
    kind, count = F.col("kind"), F.col("count")
    max_terms = max(common_words, _FRACTION_STEPS + 1)
    top_terms = stage(
        top_k_per_group(
            _count_features_by_language(docs),
            ["lang", "kind"],
            [count.desc(), "term"],
            max_terms,
        )
    )
    language_totals = top_terms.rows.filter(
        (kind == "total") & (count >= max(min_words, 1))
    )
    top_languages = (
        language_totals.orderBy(count.desc(), "lang")
        .limit(max_languages)
        .select("lang", "count")
    )

    median = F.percentile(F.col("term").cast("string").cast("int"), 0.5, count).alias(
        "count"
    )
    class_medians = (
        top_terms.rows.filter(kind.isin(*CHAR_CLASSES))
        .groupBy("lang", "kind")
        .agg(median)
    )
    top_words = top_terms.rows.filter(
        (kind == "word") & (F.col("rank") <= common_words)
    )
    bins = top_words.unionByName(class_medians, allowMissingColumns=True)
    selected_bins = bins.join(
        top_languages.toDF("large", "total"), F.col("lang").eqNullSafe(F.col("large"))
    )
    histograms = defaultdict(dict)
    for row in sorted(
        selected_bins.collect(), key=lambda r: (-r.total, r.lang or "", r.rank or 0)
    ):
        histograms[row.lang, row.total][
            row.kind if row.term is None else bytes(row.term)
        ] = row["count"]
    top_terms.discard()

    def build_profile(
        language: str | None, total: int, counts: dict
    ) -> LanguageProfile:
        # Smooth every class by half a step so that the histogram is never all zeros.
        fractions = np.array([counts.pop(name) + 0.5 for name in CHAR_CLASSES])
        other_count = total - sum(counts.values())
        return LanguageProfile(
            language, fractions, list(counts), np.array([*counts.values(), other_count])
        )

    return [build_profile(*key, counts) for key, counts in histograms.items()]


def _count_features_by_language(docs: DataFrame) -> DataFrame:
    """Per ``lang``, count each word, all words, and the documents at each quantised fraction of
    each character class. ``kind`` is ``word``, ``total`` or the character class name.
    """
    char_class_table = get_char_class_table()

    def count_batch(batch):
        languages = batch["lang"].dictionary_encode(null_encoding="encode")
        for index, language in enumerate(languages.dictionary):
            texts = TextBatch.of(
                batch["text"].filter(languages.indices.to_numpy() == index)
            )
            words = texts.lower().words(LETTERS).values
            char_counts = class_counts(texts, char_class_table)
            fractions = char_counts.T * _FRACTION_STEPS // char_counts.sum(axis=1)
            terms = {
                name: pa.array(row).cast(pa.string())
                for name, row in zip(CHAR_CLASSES, fractions)
            }
            counts_by_kind = {
                kind: values.value_counts().flatten() for kind, values in terms.items()
            }
            counts_by_kind["word"] = words.value_counts().flatten()
            counts_by_kind["total"] = pa.array([""]), [len(words)]
            for kind, (values, counts) in counts_by_kind.items():
                keys = {
                    "lang": pa.repeat(language, len(values)),
                    "kind": pa.repeat(kind, len(values)),
                }
                yield pa.table(
                    {**keys, "term": values.cast(pa.large_binary()), "count": counts}
                )

    def count_partition(batches):
        return combine_counts(
            counts
            for batch in limit_batch_bytes(batches)
            for counts in count_batch(batch)
        )

    texts = docs.select(F.col("lang").cast("string"), sanitized_text()).filter(
        F.col("text") != ""
    )
    partial_counts = map_batches(
        texts, count_partition, "lang string, kind string, term binary, count long"
    )
    return partial_counts.groupBy("lang", "kind", "term").agg(
        F.sum("count").alias("count")
    )


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `noise_allowance` scales the divergence expected from sampling noise."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_class_distance: float = 0.17
    max_word_distance: float = 0.3
    noise_allowance: float = 3.0
    min_histogram_chars: int = 100
    min_histogram_words: int = 30

    def judge(
        self,
        texts: TextBatch,
        languages: list,
        references: list[LanguageProfile],
        char_class_table,
    ) -> Columns:
        """Compute the output columns of `with_quality_verdict` for one batch."""
        stats = compute_text_statistics(texts, self.repeat_window)
        failed = (stats["n_words"] < self.min_words) | (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * stats["n_words"]
        )
        result = stats | {"base_failed": failed, "kept": ~failed}
        if not references:
            null_cols = ("nearest_language", "class_distance", "word_distance")
            return result | dict.fromkeys(null_cols, [None] * texts.size)

        reference_langs = [reference.language for reference in references]
        is_comparable = np.array(
            [language is None or language in reference_langs for language in languages]
        )
        char_counts = class_counts(texts, char_class_table)
        n_chars = char_counts.sum(axis=1)
        class_distances = np.array(
            [
                jensen_shannon_distance(char_counts, ref.class_counts)
                for ref in references
            ]
        )
        word_distances, n_words = compute_word_distances(texts, references)
        use_class = is_comparable & (n_chars >= self.min_histogram_chars)
        use_word = is_comparable & (n_words >= self.min_histogram_words)
        word_bins = np.array([[len(reference.word_counts)] for reference in references])
        normalised_distances = np.maximum(
            use_class
            * class_distances
            / self._limit(self.max_class_distance, len(CHAR_CLASSES), n_chars),
            use_word
            * word_distances
            / self._limit(self.max_word_distance, word_bins, n_words),
        )
        nearest = normalised_distances.argmin(axis=0), np.arange(texts.size)
        return result | {
            "kept": ~failed & (normalised_distances[nearest] <= 1),
            "nearest_language": pa.array(reference_langs).take(
                pa.array(nearest[0], mask=~use_class & ~use_word)
            ),
            "class_distance": pa.array(class_distances[nearest], mask=~use_class),
            "word_distance": pa.array(word_distances[nearest], mask=~use_word),
        }

    def _limit(
        self, max_distance: float, num_bins, sample_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the distance threshold, widened to allow for sampling noise.

        A sample of size n diverges from its source distribution by (num_bins - 1) / (8 n ln 2) bits
        on average.
        """
        expected_divergence = (num_bins - 1) / (
            8 * np.log(2) * np.maximum(sample_sizes, 1)
        )
        return np.sqrt(max_distance**2 + self.noise_allowance * expected_divergence)


def with_quality_verdict(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: list[LanguageProfile] | None = None,
) -> DataFrame:
    """Add text statistics, distances and a pass/fail flag, without filtering or shuffling rows.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``#*$%&|<>``).
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word n-gram that occurs at least twice in the text.
    - ``base_failed``: too few words (including null or empty text) or too many repeated words.
    - ``nearest_language``, and the ``class_distance`` and ``word_distance`` to it. Ties resolve to
      the earlier reference. A distance is null if its check was skipped.
    - ``kept``: passed the base checks and is within the distance thresholds.

    By default, the references are built from `docs`. If a document specifies a language that has no
    reference, the distance checks are skipped and only the base checks apply.
    """
    references = build_language_references(docs) if references is None else references
    char_class_table = get_char_class_table()

    def evaluate_batch(batch):
        return rules.judge(
            TextBatch.of(batch["text"]),
            batch["lang"].to_pylist(),
            references,
            char_class_table,
        )

    return with_kernel_columns(
        docs,
        evaluate_batch,
        _RULE_RESULT_SCHEMA,
        sanitized_text(),
        F.col("lang").cast("string").alias("lang"),
    )
