"""Token ids as the ``tokenizers`` library gives them for a byte-level BPE file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

from pyarrow import RecordBatch
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfscan.llm.words import WordEncoder, encode_batches, with_ids

BYTE_BPE_FILE = "byte_bpe_50k.json"


def default_tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in own]
    return {byte: chr(byte) for byte in own} | {byte: chr(0x100 + n) for n, byte in enumerate(others)}


def read_definition(tokenizer_path: str | None = None) -> str:
    """The content of a byte-level BPE tokenizer file (a few MB), checked for its kind.

    Added tokens must start with ``<|``, the mark by which texts that may hold them are told.
    """
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    parsed = json.loads(definition)
    if (parsed["pre_tokenizer"]["type"] != "ByteLevel" or parsed["pre_tokenizer"]["add_prefix_space"]
            or not all(entry["content"].startswith("<|") for entry in parsed["added_tokens"])):
        raise ValueError("not a byte-level BPE tokenizer file of the supported kind")
    return definition


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so that the tasks of a worker share known words."""
    key = hash(definition)
    if key not in _encoders:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        characters, model = byte_characters(), tokenizer.model
        _encoders[key] = WordEncoder(
            lambda word: [token.id for token in model.tokenize(word.decode("latin-1").translate(characters))],
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids)
    return _encoders[key]


def batch_tokenizer(tokenizer_path: str | None = None) -> Callable[[Iterator[RecordBatch]], Iterator[RecordBatch]]:
    """``tokenized`` for the Arrow batches of a task, so that the task can go on with the ids."""
    definition = read_definition(tokenizer_path)
    return lambda batches: encode_batches(batches, _encoder(definition))


def tokenized(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``documents`` with ``ids`` in place of ``text``, for a byte-level BPE tokenizer file.

    The file is read on the driver and sent to the tasks (a few MB).
    """
    definition = read_definition(tokenizer_path)
    return with_ids(documents, lambda: _encoder(definition))
