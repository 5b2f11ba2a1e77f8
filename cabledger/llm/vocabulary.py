"""Public byte-level vocabularies, loaded on the driver and serialized with each task."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import tiktoken

# The standard pre-tokenization pattern for byte-level BPE. Whitespace is matched in blocks;
# otherwise a million consecutive spaces would overflow the regex engine's stack.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256})*\s{1,256}(?!\S)|\s+"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def read_pieces(path: str) -> list[bytes]:
    """Read the token byte strings from a ``.tiktoken`` rank file."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]


@dataclass(frozen=True)
class BytePairVocabulary:
    """A byte-level BPE vocabulary whose token ids follow merge order."""

    ids: dict[bytes, int]
    special_ids: dict[str, int]

    @classmethod
    def read(cls, path: str) -> "BytePairVocabulary":
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if not plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_pair_model(config):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = _bytes_by_symbol()
        ids = {
            bytes(byte_decoder[symbol] for symbol in token): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_ids
        }
        return cls(ids, special_ids)

    def encoding(self) -> tiktoken.Encoding:
        """Build an encoder that produces the same ids as ``tokenizers``, five times as fast."""
        return tiktoken.Encoding(
            "byte_pairs",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self.ids,
            special_tokens=self.special_ids,
        )


def _is_plain_byte_pair_model(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    is_standard = (
        pre_tokenizer.get("use_regex", True) and not pre_tokenizer["add_prefix_space"]
    )
    return is_standard and merge_ids == sorted(merge_ids)


def _bytes_by_symbol() -> dict[str, int]:
    """Map byte-level BPE symbols to byte values.

    Printable bytes other than space represent themselves; the rest use code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }
