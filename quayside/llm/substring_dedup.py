"""Deduplicate long word sequences across documents using suffix automata.

The reference is the text that later documents may have copied (see `repeats`). It is split into
shards, with one suffix automaton built per shard. Streaming a later document through an automaton
gives the matching statistics: the length of the longest match ending at each word.
"""

import hashlib
import pickle
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    inline,
    size,
    struct,
    when,
)

from quayside.llm import windows
from quayside.llm.batches import map_groups, make_struct_array
from quayside.llm.corpus import (
    read_table,
    materialize_for_join,
    text_bytes,
    with_derived_columns,
    remove_spans,
)
from quayside.llm.repeats import (
    PASSAGE_KEY,
    MATCH_RESULT_SCHEMA,
    RepeatSearchConfig,
    build_match_results,
    with_repeated_spans,
)

_SEPARATOR = -1


class SuffixAutomaton(NamedTuple):
    """Recognises every contiguous word sequence in a set of passages (Blumer et al., 1985).

    For each state, `moves` holds its transitions keyed by word symbol, `links` holds its suffix
    link, and `depths` holds the length of its longest word sequence.
    """

    symbols: dict[Hashable, int]
    moves: list[dict[int, int]]
    links: list[int]
    depths: list[int]

    @classmethod
    def of(cls, passages: Iterable[Sequence[Hashable]]) -> "SuffixAutomaton":
        """Build the automaton in time and space linear in the number of words."""
        symbols = {}
        transitions = [{}]
        links = [-1]
        depths = [0]
        last = 0
        for words in passages:
            for symbol in [
                *(symbols.setdefault(word, len(symbols)) for word in words),
                _SEPARATOR,
            ]:
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                depths.append(depths[state] + 1)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(symbol, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if depths[target] == depths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                depths.append(depths[state] + 1)
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = links[state]
        return cls(symbols, transitions, links, depths)

    def matching_statistics(self, words: Iterable[Hashable]) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, within any one passage."""
        symbols, transitions, links, depths = self
        state = length = 0
        for symbol in map(symbols.get, words):
            while state and symbol not in transitions[state]:
                state = links[state]
                length = depths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield length


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = 256 * 1024
) -> DataFrame:
    """Remove from `text` every sequence of at least `min_words` words that also occurs in a
    document with a smaller `doc_id`, and add `spans`, the removed byte ranges.

    Words are split on ASCII whitespace and compared without normalisation. Matching uses the
    original input, and whitespace around removed spans is preserved. The automata are built on the
    executors, then broadcast if their total size is small or shuffled by shard otherwise.

    Null, empty and short texts are unchanged. Rows with a null id are also unchanged and are never
    used as references. Rows with the same id are not deduplicated against each other.
    """
    deduplicated_text = remove_spans(col("text").cast("binary"), col("spans")).cast(
        "string"
    )
    text = when(size("spans") > 0, deduplicated_text).otherwise(col("text"))
    return with_derived_columns(
        _with_repeated_word_spans(docs, min_words, shard_bytes),
        text,
        lambda new_text: {"text": new_text},
    )


def repeated_word_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and removed word counts per document, and a SHA-256 of the remaining words."""

    @arrow_udf(returnType="n_words bigint, n_removed bigint, kept_sha256 string")
    def compute_dedup_stats(
        original_texts: pa.Array, deduplicated_texts: pa.Array
    ) -> pa.Array:
        total_counts = [len(text.as_py().split()) for text in original_texts]
        remaining_counts = []
        digests = []
        for text in deduplicated_texts:
            words = text.as_py().split()
            remaining_counts.append(len(words))
            digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
        return make_struct_array(
            n_words=total_counts,
            n_removed=np.subtract(total_counts, remaining_counts),
            kept_sha256=digests,
        )

    docs = read_table(spark, data_dir, "documents").withColumn("original", text_bytes())
    dedup_stats = inline(array(compute_dedup_stats("original", text_bytes())))
    return remove_repeated_passages(docs).select("doc_id", dedup_stats)


def _with_repeated_word_spans(
    docs: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    def match_probes(references: DataFrame, probes: DataFrame) -> DataFrame:
        automata = map_groups(
            references, ["shard"], _build_automata, "shard bigint, automaton binary"
        )
        return (
            probes.repartition("shard", "block")
            .groupBy("shard", "block")
            .agg(collect_list(struct(*PASSAGE_KEY, "content")).alias("probes"))
            .join(materialize_for_join(automata, F.length("automaton")), "shard")
            .mapInArrow(partial(_probe_automata, width), MATCH_RESULT_SCHEMA)
        )

    search = RepeatSearchConfig(
        windows.Words, width, False, [width // 4 + 1], shard_bytes
    )
    return with_repeated_spans(docs, search, match_probes)


def _build_automata(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in shards:
        automaton = SuffixAutomaton.of(
            text.split() for text in shard["content"].to_pylist()
        )
        serialized = pickle.dumps([*automaton])
        yield pa.record_batch({"shard": shard["shard"][:1], "automaton": [serialized]})


def _probe_automata(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, serialized in zip(batch["probes"], batch["automaton"]):
            automaton = SuffixAutomaton(*pickle.loads(serialized.as_buffer()))
            probes = pa.RecordBatch.from_struct_array(block.values)
            contents = probes["content"].to_pylist()
            match_lengths = np.concatenate(
                [
                    np.fromiter(automaton.matching_statistics(text.split()), int)
                    for text in contents
                ]
            )
            words = windows.Words(contents)
            starts = windows.window_starts(words.bounds, width)
            is_match = match_lengths[starts + width - 1] >= width
            yield from build_match_results(
                probes, words, width, starts[is_match], starts[~is_match]
            )
