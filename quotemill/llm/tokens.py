"""Encode text as token ids with a pretrained tokenizer."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from quotemill.llm.arrays import (
    ArrayFunction,
    WordCache,
    to_binary_array,
    map_texts,
    split_words,
)

ID_BYTES = 4
ID_LISTS = pa.list_(pa.uint32())
# Latin-1 letters, whose normalization does not depend on their position in a run of letters.
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
# Matches a letter followed by punctuation, excluding the characters used in special tokens.
LETTER_THEN_PUNCTUATION = rf"({LETTER})([.,;:!?\"#$%&*)])"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_ids(
    text: Column | str, tokenizer_path: str, eos_id: int, by_word: bool = False
) -> Column:
    """Encode text as token ids followed by ``eos_id``, packed as little-endian uint32. Nulls are treated as empty.

    ``by_word`` encodes each distinct word only once per task, which is several times faster. It gives the same ids
    if the tokenizer drops whitespace, treats a run of letters as one word and has no such word as a special token.
    The tokenizer is serialized with the tasks, so executors do not need a copy of its file.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def make_encoder() -> ArrayFunction:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = _word_encoder(tokenizer) if by_word else _text_encoder(tokenizer)

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encode(texts.fill_null(""))
            offsets = ids.offsets.to_numpy()
            ids_with_eos = np.insert(
                ids.values.to_numpy().astype("<u4", copy=False), offsets[1:], eos_id
            )
            return to_binary_array(ids_with_eos, offsets + np.arange(len(offsets)))

        return encode_batch

    return map_texts(text, make_encoder, "binary")


def _text_encoder(tokenizer: Tokenizer) -> ArrayFunction:
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ),
            ID_LISTS,
        )

    return encode


def _word_encoder(tokenizer: Tokenizer) -> ArrayFunction:
    """Build an encoder that caches token ids per word.

    Runs of letters are normalized with a translation table and passed directly to the model, at a third of the cost.
    """
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    letters = re.findall(LETTER, "".join(map(chr, range(256))))
    char_map = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(normalize(letter))[0][0]
        for letter in letters
    }
    is_alphabetic = re.compile(f"{LETTER}+").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode_parts(parts: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for part in parts.to_numpy(zero_copy_only=False):
            if is_alphabetic(part):
                ids += [token.id for token in tokenize(part.translate(char_map))]
            else:
                ids += tokenizer.encode(part, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.uint32)
        )

    def encode_words(words: pa.Array) -> pa.Array:
        return _concat_token_ids(
            pc.replace_substring_regex(words, LETTER_THEN_PUNCTUATION, r"\1 \2"),
            part_cache,
        )

    part_cache = WordCache(encode_parts)
    word_cache = WordCache(encode_words)
    return lambda texts: _concat_token_ids(texts, word_cache)


def _concat_token_ids(texts: pa.Array, cache: WordCache) -> pa.Array:
    words = split_words(texts)
    indices, cached_ids = cache.look_up(words.values)
    ids = cached_ids.take(indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
