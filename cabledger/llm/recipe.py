"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame

from cabledger.llm import mixing, packing
from cabledger.llm.text import word_count
from cabledger.llm.vocabulary import resolve_tokenizer_path
from cabledger.sources.scratch import materialize

LANGUAGE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents and split them into chunks that fit in a training sequence."""
    path = resolve_tokenizer_path(TOKENIZER_FILE)
    return packing.tokenize_and_split(documents, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def compute_sizes_and_targets(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return materialized tables of per-document ``size`` in words and per-source ``target``."""
    sizes = mixing.compute_document_sizes(documents, word_count("text"))
    sources = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(sizes), SOURCE_WEIGHTS
    )
    return sizes, materialize(mixing.with_targets(sources, MIX_BUDGET, MAX_EPOCHS))
