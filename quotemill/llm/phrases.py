"""Lempel-Ziv phrase signatures, which measure text similarity by the overlap of compression dictionaries.

See Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance" (2017).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.llm.arrays import map_texts

HASH_DTYPE = np.dtype(">u4")


def lempel_ziv_phrases(data: bytes) -> set[int]:
    """Build the LZ78 dictionary, where each phrase is the shortest next byte sequence not already in it.

    Phrases are encoded as integers (a leading 1 byte, then the phrase bytes), which are the fastest representation
    to extend and look up in Python.
    """
    phrases: set[int] = set()
    phrase = 1
    for byte in data:
        phrase = phrase * 256 + byte
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = 1
    return phrases


def phrase_signature(text: Column | str, size: int = 128) -> Column:
    """Compute a bottom-k MinHash signature: the ``size`` smallest 32-bit phrase hashes, in ascending order, as bytes.

    The full text is used, and identical texts have identical signatures. The signature is shorter if the text has
    fewer phrases, and empty for null or empty text.
    """

    def compute_signature(data: bytes) -> bytes:
        phrases = lempel_ziv_phrases(data)
        # Python hashes integers modulo 2**61 - 1, which is stable across processes. SplitMix64 then mixes the bits.
        hashes = np.fromiter(map(hash, phrases), np.uint64, len(phrases))
        hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
        hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
        min_hashes = np.sort((hashes >> 32).astype(np.uint32))[:size]
        return (
            min_hashes[np.diff(min_hashes, prepend=-1) > 0].astype(HASH_DTYPE).tobytes()
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_signature, texts.fill_null("").cast(pa.binary()).to_pylist()),
            pa.binary(),
        )

    return map_texts(text, lambda: process_batch, "binary")


def phrase_similarity(
    left: Column | str, right: Column | str, size: int = 128
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from signatures of the same ``size``.

    The estimate is the fraction of the union's ``size`` smallest hashes that appear in both signatures, so it is exact
    for short texts. Two empty signatures have similarity 1, and null is treated as empty.
    """

    def estimate_jaccard(left_sig: bytes, right_sig: bytes) -> float:
        hashes = np.sort(
            np.frombuffer(left_sig + right_sig, HASH_DTYPE).astype(np.uint32)
        )
        duplicate_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
        num_shared = np.count_nonzero(
            duplicate_indices - np.arange(len(duplicate_indices)) < size
        )
        return (
            num_shared / min(size, len(hashes) - len(duplicate_indices))
            if len(hashes)
            else 1.0
        )

    @F.arrow_udf("double")
    def similarity_udf(left_sigs: pa.Array, right_sigs: pa.Array) -> pa.Array:
        return pa.array(
            map(
                estimate_jaccard,
                left_sigs.fill_null(b"").to_pylist(),
                right_sigs.fill_null(b"").to_pylist(),
            ),
            pa.float64(),
        )

    return similarity_udf(left, right)
