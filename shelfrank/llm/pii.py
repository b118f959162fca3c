"""Detect and redact PII using only built-in Spark functions.

Bootstrapping is seeded with validated e-mail addresses, IP addresses, card and phone numbers, and
unambiguous secret keys. The tokens preceding a seed form its context patterns. Patterns and
candidate identifiers make up a bipartite graph that is scored iteratively: a pattern's confidence
is the corpus-wide fraction of what follows it that is known to be of one PII kind, and a reliable
pattern propagates its kind to the unlabelled identifiers that follow it. Those in turn induce more
patterns. For example, ``call me on`` is learned and detects phone numbers in local formats, whereas
``the`` is never accepted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.frames import (
    BROADCAST_ROWS,
    row_key,
    unique_column_name,
    sanitized_text,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.sources.scratch import StagedTable, restage, stage

# The lookbehinds and possessive quantifiers don't change what these match. They keep matching time
# linear and prevent stack overflows on long runs of letters or digits.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A number with optional separators, or a word containing a digit or an at sign.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\p{N}])"
    r"(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9])*+|(?=[A-Za-z._%+/-]{0,63}+[0-9@]|AKIA)@?[A-Za-z])"
    r"(?:[._%+@/-]?[A-Za-z0-9])*+"
)
_MIN_IDENTIFIER_LENGTH = 6
# AWS access key ids, and hex-encoded keys of at least 128 bits.
_SECRET_PATTERN = r"^(?:AKIA[A-Z0-9]{16}|(?=[0-9]*+[a-f])[0-9a-f]{32,}+)$"
_PREFILTER_PATTERN = r"[0-9@]|AKIA"
_IPV4_OCTETS_PATTERN = (
    r"^(?:(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$"
)
_TOKEN_PATTERN = r"[\p{L}\p{N}]++|[:=#]"
_CHARS_PER_TOKEN = 40


@dataclass(frozen=True)
class PiiFindings:
    """PII detection results for a corpus.

    `identifiers` holds each labelled ``value`` with its ``kind`` and ``confidence``; `patterns`
    holds each accepted ``pattern`` with its ``kind``, ``confidence`` and ``support``.
    """

    spans: DataFrame
    identifiers: DataFrame
    patterns: DataFrame

    def with_spans(self, docs: DataFrame, name: str = "spans") -> DataFrame:
        """Add a sorted array of (``start``, ``order``, ``end``, ``kind``, ``base``) structs.

        The array is empty if there is no PII. Offsets are in code points and ``end`` is exclusive.
        ``base`` flags validated matches of `SEED_PATTERNS`, and ``order`` is the index of the
        matching pattern. Spans of different kinds may overlap.
        """
        key_col = unique_column_name(docs, "_key")
        spans_col = unique_column_name(docs, "_found")
        joined = lookup_join(
            docs.withColumn(key_col, row_key()),
            self.spans.toDF(key_col, spans_col),
            key_col,
            "left",
        )
        return joined.withColumn(name, F.coalesce(spans_col, F.array())).drop(
            key_col, spans_col
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span with a tag such as ``<EMAIL>``.

        Overlapping spans are merged under the first span's tag. Texts with no spans, including
        nulls, are left unchanged.
        """
        spans_col = unique_column_name(docs, "_spans")
        masked = _mask_spans(sanitized_text(), F.col(spans_col))
        text = F.when(F.size(spans_col) > 0, masked).otherwise(F.col("text"))
        return self.with_spans(docs, spans_col).withColumn("text", text).drop(spans_col)


@dataclass(frozen=True)
class PiiBootstrapper:
    """Detects PII by bootstrapping context patterns from seed matches.

    A pattern has up to `context_tokens` tokens, each a word or one of ``:=#``. It is accepted if at
    least `min_support` distinct identifiers of one kind follow it and its confidence reaches
    `min_confidence`. An ordinary word after the pattern is a negative example with weight 1, and an
    unlabelled identifier is one with weight `unknown_weight`. Each identifier is counted once, so
    duplicate documents cannot inflate a pattern's confidence.
    """

    context_tokens: int = 3
    min_support: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.2
    iterations: int = 3

    def search(self, docs: DataFrame, seeds: DataFrame | None = None) -> PiiFindings:
        """Detect PII in all texts. `seeds` may add known identifiers as (``value``, ``kind``).

        Null and empty texts have no spans. Rows are keyed by id and text, so null and duplicate ids
        are safe. Ties between kinds resolve to the alphabetically last one.
        """
        mentions = stage(self._mentions(docs)).rows
        edges = self._edges(docs, mentions)
        seed_labels = mentions.select("value", "kind")
        if seeds is not None:
            seed_labels = seed_labels.unionByName(seeds.select("value", "kind"))
        initial_labels = (
            seed_labels.dropna().groupBy("value").agg(F.max("kind").alias("kind"))
        )
        known = stage(initial_labels.withColumn("confidence", F.lit(1.0)))
        for _ in range(self.iterations):
            previous_count = known.count
            known = restage(known, self._spread(edges, known.rows))
            if known.count == previous_count:
                break

        labelled_mentions = lookup_join(
            mentions, known.rows.withColumnRenamed("kind", "learned"), "value"
        )
        kind = F.coalesce("kind", "learned").alias("kind")
        is_seed = F.col("order") < len(SEED_PATTERNS)
        span = F.struct("start", "order", "end", kind, is_seed.alias("base"))
        spans = labelled_mentions.groupBy("key").agg(F.sort_array(F.collect_list(span)))
        return PiiFindings(
            spans, known.rows, self._reliable_patterns(edges, known.rows).drop("cue")
        )

    def _mentions(self, docs: DataFrame) -> DataFrame:
        """Extract seed matches, plus candidate identifiers not contained in a seed match."""
        text = F.col("text")
        context_chars = _CHARS_PER_TOKEN * self.context_tokens
        regexes = enumerate([*SEED_PATTERNS.values(), _IDENTIFIER_PATTERN])
        matches = F.concat(
            *(
                _find_matches(text, regex, order, context_chars)
                for order, regex in regexes
            )
        )
        texts = docs.select(row_key().alias("key"), sanitized_text()).filter(
            text.rlike(_PREFILTER_PATTERN)
        )

        value = F.col("value")
        is_seed = F.col("order") < len(SEED_PATTERNS)
        seed_kind = F.get(F.lit(list(SEED_PATTERNS)), "order")
        digits = F.regexp_replace(value, "[^0-9]+", "")
        is_valid = (
            F.when(seed_kind == "ip", value.rlike(_IPV4_OCTETS_PATTERN))
            .when(
                seed_kind == "card",
                F.length(digits).between(12, 19) & _passes_luhn(digits),
            )
            .when(seed_kind == "phone", F.length(digits).between(9, 15))
            .otherwise(is_seed | (F.length(value) >= _MIN_IDENTIFIER_LENGTH))
        )
        valid_matches = (
            texts.select("key", F.inline(matches)).filter(is_valid).distinct()
        )
        running_window = Window.partitionBy("key").orderBy("start")
        is_covered = F.max(F.when(is_seed, F.col("end")).otherwise(0)).over(
            running_window
        ) >= F.col("end")
        kind = F.coalesce(seed_kind, F.when(value.rlike(_SECRET_PATTERN), "secret"))
        context = F.slice(F.reverse(_tokens(F.col("before"))), 1, self.context_tokens)
        return (
            valid_matches.withColumns(
                {"covered": is_covered, "kind": kind, "context": context}
            )
            .filter(is_seed | ~F.col("covered"))
            .drop("covered", "before")
        )

    def _edges(self, docs: DataFrame, mentions: DataFrame) -> DataFrame:
        """Return one row per (pattern, identifier), for patterns that can reach `min_support`.

        ``cue`` is the pattern's hash, and ``ordinary`` counts its occurrences that are not followed
        by an identifier.
        """
        preceding_tokens = [F.get("context", lag) for lag in range(self.context_tokens)]
        patterns = [
            F.when(
                F.size("context") >= length,
                F.struct(
                    pattern_hash.alias("cue"),
                    F.concat_ws(" ", *preceding_tokens[length - 1 :: -1]).alias(
                        "pattern"
                    ),
                ),
            )
            for length, pattern_hash in enumerate(
                _hash_context_suffixes(preceding_tokens), 1
            )
        ]
        cooccurrences = mentions.select(
            "value", F.inline(F.array_compact(F.array(*patterns)))
        )
        edges = cooccurrences.groupBy("cue", "pattern", "value").agg(
            F.count("*").alias("uses")
        )
        totals = edges.groupBy("cue").agg(
            F.count("*").alias("values"), F.sum("uses").alias("uses")
        )
        candidates = stage(totals.filter(F.col("values") >= self.min_support))
        n_negatives = F.greatest(F.col("count") - F.col("uses"), F.lit(0)).alias(
            "ordinary"
        )
        negative_counts = candidates.rows.join(
            self._occurrences(docs, candidates), "cue"
        ).select("cue", n_negatives)
        return stage(lookup_join(edges.drop("uses"), negative_counts, "cue")).rows

    def _occurrences(self, docs: DataFrame, patterns: StagedTable) -> DataFrame:
        """Count each pattern hash (``cue``) across all texts, covering at least `patterns`."""
        lag_names = [f"back_{lag}" for lag in range(self.context_tokens)]
        lagged_tokens = [
            F.concat(F.array_repeat(F.lit(""), lag), "tokens").alias(name)
            for lag, name in enumerate(lag_names)
        ]
        pattern_hashes = (
            docs.select(_tokens(sanitized_text()).alias("tokens"))
            .select(F.inline(F.arrays_zip(*lagged_tokens)))
            .dropna(subset=lag_names[:1])
            .select(
                F.explode(
                    F.array(*_hash_context_suffixes(list(map(F.col, lag_names))))
                ).alias("cue")
            )
        )
        if patterns.count <= BROADCAST_ROWS:
            pattern_hashes = pattern_hashes.join(
                F.broadcast(patterns.rows.select("cue")), "cue", "left_semi"
            )
        return pattern_hashes.groupBy("cue").count()

    def _reliable_patterns(self, edges: DataFrame, known: DataFrame) -> DataFrame:
        labelled = lookup_join(edges, known, "value", "left")
        by_kind = labelled.groupBy("cue", "pattern", "ordinary", "kind")
        kind_stats = by_kind.agg(
            F.count("*").alias("support"), F.sum("confidence").alias("evidence")
        )
        weight = F.when(F.col("kind").isNull(), self.unknown_weight).otherwise(1.0)
        weighted_support = F.sum(weight * F.col("support")).over(
            Window.partitionBy("cue")
        )
        # Smooth with one negative pseudo-count so that low-support patterns aren't overconfident.
        confidence = F.round(
            F.col("evidence") / (weighted_support + F.col("ordinary") + 1), 9
        )
        scored = kind_stats.select(
            "cue", "pattern", "kind", confidence.alias("confidence"), "support"
        )
        return scored.filter(
            (F.col("support") >= self.min_support)
            & (F.col("confidence") >= self.min_confidence)
        )

    def _spread(self, edges: DataFrame, known: DataFrame) -> DataFrame:
        """Propagate labels from patterns to identifiers, keeping the most confident one for each."""
        propagated = lookup_join(
            edges.select("cue", "value"), self._reliable_patterns(edges, known), "cue"
        )
        best_label = F.max(F.struct("confidence", "kind")).alias("best")
        merged = (
            known.unionByName(propagated.select(*known.columns))
            .groupBy("value")
            .agg(best_label)
        )
        return merged.select("value", "best.kind", "best.confidence")


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def _hash_context_suffixes(tokens: list[Column]) -> list[Column]:
    """Hash the last 1, 2, ... context tokens. `tokens` must be ordered nearest first."""
    return [F.xxhash64(*tokens[:length]) for length in range(1, len(tokens) + 1)]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` once. Spark would re-evaluate it inside lambdas."""
    return F.transform(F.array(value), func)[0]


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride on each pass."""
    passes = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))

    def scan_step(acc: Column, pass_index: Column) -> Column:
        stride = F.pow(F.lit(2), pass_index).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return F.aggregate(passes, numbers, scan_step)


def _find_matches(text: Column, regex: str, order: int, context_chars: int) -> Column:
    """Return all regex matches with their offsets, derived from the match and gap lengths."""

    def build_match(pair: Column, end: Column) -> Column:
        return F.struct(
            F.lit(order).alias("order"),
            (end - F.length(pair["value"])).alias("start"),
            end.alias("end"),
            pair["value"].alias("value"),
            F.right(pair["gap"], F.lit(context_chars)).alias("before"),
        )

    def add_offsets(pairs: Column) -> Column:
        lengths = F.transform(
            pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["value"])
        )
        return F.zip_with(pairs, _prefix_scan(lengths, lambda a, b: a + b), build_match)

    values = F.regexp_extract_all(text, F.lit(regex), 0)
    gaps = F.split(text, regex)
    pairs = F.arrays_zip(values.alias("value"), gaps.alias("gap"))
    return _evaluate_once(
        F.filter(pairs, lambda pair: pair["value"].isNotNull()), add_offsets
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing the text as UTF-32 for constant-time offset lookups."""

    def build_masked_text(state: Column) -> Column:
        def previous_end(index: Column) -> Column:
            return F.coalesce(F.get(state["reach"], index - 1), F.lit(0))

        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(state["wide"], 4 * start + 1, 4 * (end - start))
            # Decoding strips one byte order mark, so prepend one to preserve any in the text itself.
            return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), chunk), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            tagged = F.concat(
                slice_text(previous_end(index), span["start"]),
                F.format_string("<%S>", span["kind"]),
            )
            return F.when(span["start"] >= previous_end(index), tagged)

        tail = slice_text(previous_end(F.size(spans)), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), tail)

    utf32_text = F.encode(text, "UTF-32")
    running_max_end = _prefix_scan(spans["end"], F.greatest)
    return _evaluate_once(
        F.struct(utf32_text.alias("wide"), running_max_end.alias("reach")),
        build_masked_text,
    )
