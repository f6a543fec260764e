"""Encode text as token IDs with a ``tokenizers`` vocabulary, with optional per-word caching."""

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tarnworks.llm.arrays import RaggedArray
from tarnworks.llm.tasks import slices
from tarnworks.llm.text import dictionary_encode_words

# Number of words whose token IDs are cached per worker, at about 40 bytes per entry.
REMEMBERED_WORDS = 1 << 21

_PROBE_TEXT = " It's  42,5 %\tof\n\nthe é ́x.\r\n"
_BYTES_PER_CALL = 1 << 18
_DIVIDER, _WORDS_PER_TEXT = "`", 128


class TokenEncoder:
    """A picklable tokenizer that can be sent to executors. The tokenizer file is only needed on the driver.

    With ``by_word``, words are encoded individually and cached, which is many times faster. This is only correct for
    tokenizers that discard whitespace and never use context across it. A sanity check rejects obvious violations.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = RaggedArray.of(np.zeros(0, np.uint32), np.zeros(0, np.int64))
        self.largest_id: int = max(self._tokenizer.get_vocab().values())
        probe = pa.array([_PROBE_TEXT])
        if not np.array_equal(
            self.encode(probe).values, self._encode_each(probe).values
        ):
            raise ValueError(
                "This tokenizer encodes white space, so it cannot be used word by word."
            )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token IDs, without truncation or added special tokens."""
        if not self._by_word:
            return self._encode_each(texts)
        words, distinct_words = dictionary_encode_words(texts)
        return words.replace_each(self._recall(distinct_words.cast(pa.large_string())))

    def _recall(self, words: pa.Array) -> RaggedArray:
        if len(self._known_words) > REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            retained = np.arange(REMEMBERED_WORDS // 2)
            self._known_words, self._known_ids = self._known_words.take(
                retained
            ), self._known_ids.take(retained)
        input_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        has_delimiter = pc.match_substring(words, _DIVIDER).to_numpy(
            zero_copy_only=False
        )
        for mask, encode in (
            (~has_delimiter, self._encode_words),
            (has_delimiter, self._encode_each),
        ):
            if len(misses := np.flatnonzero(mask & (cache_indices < 0))):
                cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
                self._remember(words.take(misses), encode(words.take(misses)))
        return self._known_ids.take(cache_indices)

    def _remember(self, words: pa.Array, ids: RaggedArray) -> None:
        cached_ids = self._known_ids
        offsets = np.append(
            cached_ids.offsets, cached_ids.offsets[-1] + ids.offsets[1:]
        )
        self._known_words = pa.concat_arrays([self._known_words, words])
        self._known_ids = RaggedArray(np.append(cached_ids.values, ids.values), offsets)

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words like ``_encode_each``, but pack many into each text to amortise the per-text overhead.

        A delimiter follows each word. Falls back to ``_encode_each`` unless there is exactly one delimiter ID per word.
        """
        delimiter_ids = self._tokenizer.encode(_DIVIDER, add_special_tokens=False).ids
        delimited = RaggedArray.from_binary(
            pc.binary_join_element_wise(words.cast(pa.string()), _DIVIDER, "", " ")
        )
        texts = RaggedArray(
            delimited.values,
            np.append(delimited.offsets[::_WORDS_PER_TEXT], delimited.offsets[-1]),
        )
        ids = self._encode_each(texts.to_binary().cast(pa.large_string())).values
        ends = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(ends) != len(words):
            return self._encode_each(words)
        return RaggedArray.of(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        values, lengths = [], []
        for batch_slice in slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            values.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            lengths.extend(map(len, ids))
        return RaggedArray.of(np.concatenate(values), np.array(lengths, np.int64))
