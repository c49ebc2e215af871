"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df, get_sample_data_dir
from voltreel.llm.batches import TOKEN_ID_DTYPE
from voltreel.llm.corpus import get_tokenizer_path
from voltreel.llm.jobs import BYTE_VOCABULARY

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "score ids spans kept keep_id file row content item count draw start length piece offset "
    "sequence_id fingerprint component_id lang_pred verdict toxic words host layout key group "
    "dimensions rank mask _metadata a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "a",
    "two  spaces   and trailing  ",
    "it's don't 'll.,\nNext\n\nlines \n x\ny",
    "no\u00a0break \u2003 wide\u2028 line\x85 next",
    "Ünïcödé é è ß, à. 日本語のテキスト 🙂🙃 𝔘",
    "nul\x00byte \ufeff ▁mark <s> </s> <unk> <|endoftext|> end<|endoftext|>.",
    "x" * 5_000,
    "word " * 3_000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba be di do ku la mi no ra su te vo"
) -> str:
    """Generate seeded random text in which each word has one to three of the given syllables."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names need quoting or could collide with an operator's internal columns."""
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs and add the conflicting columns."""
    return add_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{get_sample_data_dir(scale)}/{table}.parquet").to_pylist()


def id_list(ids: bytes) -> list[int]:
    """Decode binary token ids into a list of integers."""
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


def library_ids(text: str | None) -> list[int]:
    """Encode the full text with the ``tokenizers`` library and append the EOS token id."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(BYTE_VOCABULARY)))
