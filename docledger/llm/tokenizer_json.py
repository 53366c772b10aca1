"""Load a Hugging Face `tokenizers` byte-level BPE file as a `BytePairCodec`.

The codec encodes a corpus many times faster than the library. It merges any adjacent pair that
forms a token, whereas the file lists one merge pair per token. Both produce the same ids if the ids
follow merge order and each token's bytes encode to that single token, because no other split of the
token can then occur as an adjacent pair. Both conditions are validated on load.
"""

import json
from pathlib import Path

from tokenizers import Tokenizer

from docledger.llm.bpe import BytePairCodec

# Bytes that the file format maps to their own code point. The rest map to U+0100 and up, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}


def read_tokenizer_json(path: str) -> BytePairCodec:
    """Load a codec that reproduces the file's ids, without adding or recognising special tokens.

    Raises ValueError if the codec cannot reproduce the file's ids.
    """
    content = Path(path).read_text(encoding="utf-8")
    config = json.loads(content)
    model = Tokenizer.from_str(content).model
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or not _BYTE_LEVEL_PRETOKENIZER.items() <= pre_tokenizer.items()
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")

    vocab = config["model"]["vocab"]
    merges = config["model"]["merges"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in merges]
    merged_ids = [vocab[token] for token in merged_tokens]
    if merged_ids != sorted(set(merged_ids)) or any(
        len(model.tokenize(token)) > 1 for token in merged_tokens
    ):
        raise ValueError(f"the merges in {path} do not follow from its ids")

    non_printable = [value for value in range(256) if value not in _PRINTABLE]
    byte_decoder = dict(enumerate(non_printable, 0x100))
    tokens = [*map(chr, [*_PRINTABLE, *byte_decoder]), *merged_tokens]
    return BytePairCodec(
        {t.translate(byte_decoder).encode("latin-1"): vocab[t] for t in tokens}
    )
