"""Tokenize conversations and build a loss mask over the assistant's messages.

Each conversation is rendered to a single string and encoded once, as the model will see it. The
tokens of each turn are located by binary search over the tokenizer's character offsets. Template
markers are special tokens, so no token crosses a turn boundary.
"""

import hashlib
import json
import re
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import AddedToken, Tokenizer

from quayside.llm.batches import CHUNK_BYTES
from quayside.llm.corpus import repartition_by_keys, text_or_empty

Turn = tuple[str, str]

# Opening and closing turn markers for each role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Fallback markers for other roles: role name prefix, name/text separator and text suffix.
NAMED_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")

_PART_KEY_FIELDS = {"conv_id": pa.int64(), "section": pa.int64(), "part": pa.int64()}
_FORMATTED_SCHEMA = pa.schema(
    _PART_KEY_FIELDS
    | {
        "text": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
_DECODED_SCHEMA = pa.schema(
    _PART_KEY_FIELDS
    | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | dict.fromkeys(("turns", "loss"), pa.binary())
)
_DIGEST_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *_COUNT_COLUMNS), pa.int64())
    | dict.fromkeys(("turns_sha256", "loss_sha256"), pa.string())
)


class ChatTemplate:
    """Wraps turns in role markers, escaping their content to prevent marker injection.

    If a marker appears in a message, its first character is replaced with a numeric character
    reference such as `&#91;`. An ampersand that would be parsed as such a reference is escaped too.
    """

    def __init__(self, roles: Mapping[str, tuple[str, str]] = ROLE_MARKERS):
        self._roles = dict(roles)
        self._role_of = {opening: role for role, (opening, _) in roles.items()}
        self.markers = [
            *(marker for pair in roles.values() for marker in pair),
            *NAMED_MARKERS,
        ]
        marker_pattern = "|".join(map(re.escape, self.markers))
        codepoint_pattern = "|".join(
            sorted({str(ord(text[0])) for text in ["&", *self.markers]})
        )
        self._marker = re.compile(f"({marker_pattern})")
        self._unsafe = re.compile(f"{marker_pattern}|&(?=#(?:{codepoint_pattern});)")
        self._reference = re.compile(f"&#({codepoint_pattern});")

    def escape(self, text: str) -> str:
        """Escape anything in `text` that could be parsed as a marker or an escape sequence."""
        return self._unsafe.sub(
            lambda match: f"&#{ord(match[0][0])};{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of `escape`."""
        return self._reference.sub(lambda match: chr(int(match[1])), text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the character span of each turn's content."""
        pieces, spans, position = [], [], 0
        for role, text in turns:
            opening, closing = self._roles.get(role) or self._named_markers(role)
            pieces.append(opening + self.escape(text) + closing)
            spans.append(
                (position + len(opening), position + len(pieces[-1]) - len(closing))
            )
            position += len(pieces[-1])
        return "".join(pieces), spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse text produced by `render` back into turns."""
        pieces, turns = self._marker.split(rendered), []
        for before, marker, after in zip(pieces[::2], pieces[1::2], pieces[2::2]):
            if marker in self._role_of:
                turns.append((self._role_of[marker], self.unescape(after)))
            elif marker == NAMED_MARKERS[1]:
                turns.append((self.unescape(before), self.unescape(after)))
        return turns

    def _named_markers(self, role: str) -> tuple[str, str]:
        prefix, separator, suffix = NAMED_MARKERS
        return prefix + self.escape(role) + separator, suffix


class ChatFormatter:
    """Formats conversations using a chat template and a lossless tokenizer loaded from JSON."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str | Path,
        template: ChatTemplate | None = None,
    ):
        self._template = template or ChatTemplate()
        # A post-processor would trim the offsets, and truncation would drop turns.
        overrides = dict.fromkeys(("post_processor", "truncation", "padding"))
        definition = json.loads(Path(tokenizer_path).read_bytes()) | overrides
        self._definition = spark.sparkContext.broadcast(json.dumps(definition))

    def format(
        self,
        turns: DataFrame,
        trained_role: str = "assistant",
        section_turns: int = 4096,
        part_chars: int = 1_000_000,
    ) -> DataFrame:
        """Convert `turns(conv_id, turn, role, text)` to each conversation's `text`, `token_ids`
        and `loss_mask`. The mask is true only for the content tokens of `trained_role`.

        A conversation normally produces one row. Very long ones are distributed across tasks, with
        one `section` per `section_turns` turn numbers. Sections are split at turn boundaries,
        starting a new `part` once `part_chars` characters are reached. Concatenating the rows in
        section and part order gives the same result as not splitting.

        Turns are ordered by `turn` (nulls last), role and text, and are not deduplicated. A null
        role or text is treated as empty, and rows with a null `conv_id` form one conversation.
        Other columns are ignored.
        """

        def format_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            tokenizer = self._tokenizer()
            sections = groupby(_iter_rows(batches), itemgetter("conv_id", "section"))
            for (conv_id, section), rows in sections:
                for part_idx, part in enumerate(_chunk_turns(rows, part_chars)):
                    encoded = self._encode(tokenizer, part, trained_role)
                    yield {
                        "conv_id": conv_id,
                        "section": section,
                        "part": part_idx,
                    } | encoded

        normalized_df = turns.select(
            col("conv_id").cast("bigint"),
            floor(col("turn") / section_turns).alias("section"),
            "turn",
            make_valid_utf8(coalesce("role", lit(""))).alias("role"),
            make_valid_utf8(text_or_empty()).alias("text"),
        )
        sorted_df = repartition_by_keys(
            normalized_df, "conv_id", "section"
        ).sortWithinPartitions("conv_id", asc_nulls_last("turn"), "role", "text")
        return _map_rows(sorted_df, format_parts, _FORMATTED_SCHEMA)

    def read_back(self, formatted_df: DataFrame) -> DataFrame:
        """Audit the output of `format` from only its token ids and masks, one row per conversation.

        `turns_sha256` hashes every turn's role and text, each followed by a newline. `loss_sha256`
        hashes the unescaped text selected by the loss mask. Parts are hashed incrementally, so a
        full conversation never has to fit in memory.
        """

        def decode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            tokenizer = self._tokenizer()
            for batch in batches:
                keys = batch.select([*_PART_KEY_FIELDS]).to_pylist()
                for key, ids, mask in zip(keys, batch["token_ids"], batch["loss_mask"]):
                    yield key | self._decode(
                        tokenizer, np.array(ids.values), np.array(mask.values)
                    )

        decoded_df = _map_rows(formatted_df.drop("text"), decode_parts, _DECODED_SCHEMA)
        sorted_df = decoded_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", asc_nulls_last("section"), "part"
        )
        return _map_rows(sorted_df, _hash_conversations, _DIGEST_SCHEMA).select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
            "n_tokens",
        )

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.add_special_tokens(
            [AddedToken(m, special=True) for m in self._template.markers]
        )
        return tokenizer

    def _encode(
        self, tokenizer: Tokenizer, turns: list[Turn], trained_role: str
    ) -> dict:
        text, spans = self._template.render(turns)
        encoding = tokenizer.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        mask = np.zeros(len(encoding), bool)
        for (role, _), (start, end) in zip(turns, spans):
            if role == trained_role:
                first_token = bisect_right(offsets, start, key=itemgetter(1))
                mask[
                    first_token : bisect_left(
                        offsets, end, first_token, key=itemgetter(0)
                    )
                ] = True
        return {
            "text": text,
            "token_ids": np.array(encoding.ids, np.int32),
            "loss_mask": mask,
        }

    def _decode(self, tokenizer: Tokenizer, ids: np.ndarray, mask: np.ndarray) -> dict:
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        runs = [
            tokenizer.decode(run.tolist(), False) for run in np.split(ids, boundaries)
        ]
        text = "".join(runs)
        loss_text = "".join(map(self._template.unescape, runs[1::2]))
        turns = self._template.parse(text)
        return {
            "n_turns": len(turns),
            "loss_chars": len(loss_text),
            "formatted_chars": len(text),
            "n_tokens": len(ids),
            "turns": "".join(
                f"{role}\n{content}\n" for role, content in turns
            ).encode(),
            "loss": loss_text.encode(),
        }


def _chunk_turns(rows: Iterable[dict], target_chars: int) -> Iterator[list[Turn]]:
    part, size = [], 0
    for row in rows:
        if size >= target_chars:
            yield part
            part, size = [], 0
        part.append((row["role"], row["text"]))
        size += 1 + len(row["role"]) + len(row["text"])
    yield part


def _hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, parts in groupby(_iter_rows(batches), itemgetter("conv_id")):
        counts, turns_hash, loss_hash = (
            dict.fromkeys(_COUNT_COLUMNS, 0),
            hashlib.sha256(),
            hashlib.sha256(),
        )
        for part in parts:
            counts = {name: total + part[name] for name, total in counts.items()}
            turns_hash.update(part["turns"])
            loss_hash.update(part["loss"])
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id} | counts | digests


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _map_rows(
    df: DataFrame,
    generate_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply a row generator with `mapInArrow`, buffering its output into size-bounded batches."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in generate_rows(batches):
            buffer.append(row)
            size += sum(map(sys.getsizeof, row.values()))
            if size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(generate_batches, from_arrow_schema(schema))
