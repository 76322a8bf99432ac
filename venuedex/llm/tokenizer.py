"""Tokenization with a pretrained vocabulary. Each distinct pre-token is encoded once rather than per occurrence."""

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from venuedex.llm.arrays import lengths_to_offsets, concat_ranges
from venuedex.llm.texts import Texts, Words

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_LETTER, _NUMBER, _SYMBOL, _WHITE_SPACE, _NOT_YET_KNOWN = range(5)
_MAX_CACHED_LENGTH = 64
_ENCODE_BATCH_SIZE = 4096


def resolve_vocabulary_path(path: str | None = None) -> Path:
    """Return ``path`` if given, otherwise the default vocabulary under ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Caching encoder that matches the tokenizer library's ids, without added special tokens, truncation or padding.

    Byte-level BPE never merges across pre-token boundaries, so texts are split there and only cache misses are sent
    to the library. For any other vocabulary, each text is encoded as a single piece.
    """

    def __init__(
        self,
        model: bytes,
        is_sentencepiece: bool,
        cache_entries: int,
        markers: Sequence[str],
    ) -> None:
        self._cache_entries = cache_entries
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._can_split = not is_sentencepiece and _is_plain_byte_level(
            json.loads(model)
        )
        if is_sentencepiece:
            self._encode_texts = partial(
                sentencepiece.SentencePieceProcessor(model_proto=model).encode,
                num_threads=1,
            )
            return
        # A task has one core, so the library's own thread pool would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_special_tokens(list(markers))
        self._specials = {
            id_: token.content
            for id_, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._tags = [
            (id_, special)
            for id_, special in self._specials.items()
            if re.fullmatch("<[^<>]+>", special)
        ]
        self._encode_texts = self._tokenizer_ids
        self._kinds = np.full(0x110000, _NOT_YET_KNOWN, np.uint8)

    def encode(self, texts: Texts) -> Texts:
        """Return the token ids of each text, packed as little-endian 32-bit integers."""
        pieces, offsets = self.pre_tokens(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = Texts.of(
            self.encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return Texts(ids.data, ids.offsets[offsets])

    def encode_with_offsets(self, texts: Texts) -> tuple[np.ndarray, Words]:
        """Return the flattened token ids and each token's byte range. Byte-level tokens cover the text exactly."""
        encoded = self.encode(texts)
        ids = encoded.data.view(ID_TYPE)
        offsets = encoded.offsets // ID_TYPE.itemsize
        boundaries = lengths_to_offsets(self._token_bytes[ids])
        if (boundaries[offsets] != texts.offsets).any():
            raise ValueError(
                "Offsets need a byte-level vocabulary that leaves the text as it is"
            )
        return ids, Words(texts, boundaries[:-1], boundaries[1:], offsets)

    def pre_tokens(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable pieces. Return the pieces and each text's offset into them."""
        is_boundary = (
            self._borders(texts)
            if self._can_split
            else np.zeros(len(texts.data) + 1, bool)
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Texts(texts.data, boundaries).to_arrow(), np.searchsorted(
            boundaries, texts.offsets
        )

    def encode_pieces(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes. The two-generation cache evicts the older generation when full."""
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._recent.get, pieces))
        recent_misses = [index for index, cached in enumerate(ids) if cached is None]
        for index in recent_misses:
            ids[index] = self._older.get(pieces[index])
        cache_misses = [index for index in recent_misses if ids[index] is None]
        for start in range(0, len(cache_misses), _ENCODE_BATCH_SIZE):
            batch = cache_misses[start : start + _ENCODE_BATCH_SIZE]
            for index, encoded in zip(
                batch, self._library([pieces[index] for index in batch]), strict=True
            ):
                ids[index] = encoded
        self._recent.update(
            (pieces[i], ids[i])
            for i in recent_misses
            if len(pieces[i]) <= _MAX_CACHED_LENGTH
        )
        if 2 * len(self._recent) > self._cache_entries:
            self._older, self._recent = self._recent, {}
        return pa.array(ids, pa.large_binary())

    def count_pieces(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the token count of each distinct piece."""
        return (
            pc.binary_length(self.encode_pieces(distinct_pieces)).to_numpy()
            // ID_TYPE.itemsize
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """A byte-level vocabulary spells each byte as one character, except in its special tokens."""
        sizes = np.array(
            [
                len(self._tokenizer.id_to_token(id_))
                for id_ in range(self._tokenizer.get_vocab_size())
            ]
        )
        sizes[list(self._specials)] = [
            len(special.encode()) for special in self._specials.values()
        ]
        return sizes

    def _library(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces with the tokenizer library.

        Per-call overhead dominates for short pieces, so they are joined into one text, delimited by a special token.
        """
        if self._can_split and self._tags:
            separator_id, separator = self._tags[0]
            ids = np.array(
                self._encode_texts([separator.encode().join([*pieces, b""]).decode()])[
                    0
                ],
                ID_TYPE,
            )
            separator_indices = np.flatnonzero(ids == separator_id)
            if len(separator_indices) == len(pieces):
                offsets = (
                    np.append(0, separator_indices - np.arange(len(pieces)))
                    * ID_TYPE.itemsize
                )
                packed_ids = np.delete(ids, separator_indices).tobytes()
                return [
                    packed_ids[start:end] for start, end in pairwise(offsets.tolist())
                ]
        return [
            np.array(ids, ID_TYPE).tobytes()
            for ids in self._encode_texts([piece.decode() for piece in pieces])
        ]

    def _tokenizer_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _borders(self, texts: Texts) -> np.ndarray:
        """Return a mask of pre-token boundaries: the start of each run of letters, numbers, symbols or whitespace.

        The last whitespace character before another run is split off, and joins that run if it is a plain space.
        An apostrophe stays with the letters after it, so the library handles contractions. A special token is a
        single piece, and the text on either side of it is split independently.
        """
        data = texts.data
        kinds = self._byte_kinds(texts)
        special_ranges = self._special_ranges(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (kinds[1:] != kinds[:-1]) & ~(
            (data[:-1] == ord("'")) & (kinds[1:] == _LETTER)
        )
        is_boundary[texts.offsets] = is_boundary[special_ranges] = False
        last_whitespace = np.flatnonzero(is_boundary[1:] & (kinds == _WHITE_SPACE))
        is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation_byte
        is_boundary[last_whitespace] = True
        is_boundary[
            concat_ranges(
                special_ranges[:, 0], special_ranges[:, 1] - special_ranges[:, 0]
            )
        ] = False
        is_boundary[special_ranges] = True
        return is_boundary

    def _special_ranges(self, texts: Texts) -> np.ndarray:
        """Return the byte range of each special token in the texts, using leftmost-longest matching."""
        longest_first = sorted(self._specials.values(), key=len, reverse=True)
        pattern = re.compile(
            "|".join(map(re.escape, longest_first)).encode() or b"(?!)"
        )
        data = texts.data.tobytes()
        spans = [
            match.span()
            for span in pairwise(texts.offsets.tolist())
            for match in pattern.finditer(data, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_kinds(self, texts: Texts) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        kinds = texts.translate(
            self._character_kinds(np.arange(256)).tobytes()
        ).data.copy()
        non_ascii = np.flatnonzero(texts.data >= 0x80)
        code_points = np.frombuffer(
            texts.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        kinds[non_ascii] = self._character_kinds(code_points)[
            np.cumsum(texts.data[non_ascii] >= 0xC0) - 1
        ]
        return kinds

    def _character_kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the library's pre-tokenizer for unseen ones to match its Unicode version."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _NOT_YET_KNOWN]
        ):
            probes = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
            matching_kinds = (
                kind
                for kind, probe in probes.items()
                if len(split(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_kinds, _WHITE_SPACE)
        return self._kinds[code_points]


def make_encoder_factory(
    path: str | None, cache_entries: int = 1 << 19, markers: Sequence[str] = ()
) -> Callable[[], Encoder]:
    """Return an encoder factory that embeds the ``.json`` or ``.model`` contents, so executors don't need the file.

    ``markers`` are added to a ``.json`` vocabulary as special tokens, with new ids unless already present.
    """
    vocab_path = resolve_vocabulary_path(path)
    return partial(
        Encoder,
        vocab_path.read_bytes(),
        vocab_path.suffix == ".model",
        cache_entries,
        markers,
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    needs_context = any(
        token[key]
        for token in config["added_tokens"]
        for key in ("lstrip", "rstrip", "single_word")
    )
    return is_byte_level and not (
        pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or needs_context
    )
