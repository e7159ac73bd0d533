"""Split text at boundaries that a SentencePiece or Hugging Face tokenizer never merges across."""

from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_INVALID_UTF8_BYTE = 0xFF
_PRE_TOKENS_TYPE = pa.list_(pa.binary())

# Characters that at least one of SentencePiece's normalisation rules would change.
_NORMALISATION_PROBE = (
    " A  b\t\n\x01\N{LATIN SMALL LIGATURE FI}e\N{COMBINING ACUTE ACCENT}é "
)


class PreTokenizer(Protocol):
    """Interface for pre-tokenizing text and counting tokens."""

    def split(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Split each text into pre-tokens, preserving its token count; null if that is unsafe."""

    def length(self, pre_token: bytes) -> int:
        """Return the token count of a single pre-token."""

    def count(self, text: bytes) -> int:
        """Return the token count of a full text."""


def load_pre_tokenizer(suffix: str, content: bytes) -> PreTokenizer:
    """Load a tokenizer from a file's ``content``, using its ``suffix`` to select the format."""
    if suffix == ".model":
        return _SentencePiecePreTokenizer(content)
    if suffix == ".json":
        return _HuggingFacePreTokenizer(content)
    raise ValueError(
        f"A tokenizer file must end in .model or .json, not in {suffix!r}."
    )


class _SentencePiecePreTokenizer:
    """Splits at each space that follows a non-space; pre-tokens have an implicit leading space.

    This is only valid if the model does not normalise text and no piece spans such a boundary.
    """

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        expected = f" {_NORMALISATION_PROBE}".replace(" ", _SPACE_MARK)
        self._can_cut = self._model.normalize(
            _NORMALISATION_PROBE
        ) == expected and not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )
        self._lead_tokens = self.count(b"a")

    def split(self, texts: pa.BinaryArray) -> pa.ListArray:
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
        data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1]).copy()
        if not self._can_cut or _INVALID_UTF8_BYTE in data:
            return pa.nulls(len(texts), _PRE_TOKENS_TYPE)
        is_space = data == ord(" ")
        follows_non_space = np.r_[False, ~is_space]
        follows_non_space[offsets] = False
        data[is_space & follows_non_space[:-1]] = _INVALID_UTF8_BYTE
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        delimited = pa.Array.from_buffers(pa.binary(), len(texts), buffers)
        empty_as_null = pc.if_else(np.diff(offsets) > 0, delimited, None)
        return pc.split_pattern(empty_as_null, bytes([_INVALID_UTF8_BYTE]))

    def length(self, pre_token: bytes) -> int:
        # Prepend a dummy word so that even an empty pre-token keeps its leading space.
        return self.count(b"a " + pre_token) - self._lead_tokens

    def count(self, text: bytes) -> int:
        return len(self._model.encode(text))


class _HuggingFacePreTokenizer:
    """Splits with the file's configured pre-tokenizer, unless the text contains an added token."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def split(self, texts: pa.BinaryArray) -> pa.ListArray:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        return pa.array(map(self._pre_tokens, decoded), _PRE_TOKENS_TYPE)

    def length(self, pre_token: bytes) -> int:
        return len(self._tokenizer.model.tokenize(pre_token.decode()))

    def count(self, text: bytes) -> int:
        return len(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
        )

    def _pre_tokens(self, text: str) -> list[str] | None:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        if pre_tokenizer is None or any(
            token in text or token in normalized for token in self._added
        ):
            return None
        return [
            pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
        ]
