"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support.builders import make_df_from_tuples

# Keeps even small inputs spread across multiple partitions.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}
# Column names that the operators use themselves, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *[
        "_helper",
        "_HELPER_",
        "doc",
        "words",
        "start",
        "end",
        "length",
        "count",
        "ids",
        "spans",
        "hash",
        "mask",
    ],
    *[
        "fingerprint",
        "component_id",
        "n_words",
        "kept",
        "secrets",
        "licenses",
        "payload",
        "record",
        "state",
        "a.b",
    ],
)
# Unlike temporary columns, these output columns are expected to overwrite input columns of the same name.
RESULT_COLUMNS = {"n_words", "kept", "secrets", "licenses"}

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_COMMON_WORDS = """the of and to in a is that for it as was with be by on not he this are or his from at which but have an had
they you were their one all we can her has there been if more when will would who so no river garden morning window
letter village winter market evening bridge teacher harvest kitchen journey mountain neighbour question picture music
carried opened walked remembered painted followed visited answered counted waited quiet bright heavy narrow early
gentle distant simple careful golden slowly often never together perhaps between under across behind toward""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return make_df_from_tuples(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add all ``CONFLICTING_COLUMNS``, each with its own name as the value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def passed_through(row, replaced: Iterable[str] = RESULT_COLUMNS) -> bool:
    """Return whether the columns from ``with_conflicting_columns`` are unchanged, ignoring those in ``replaced``."""
    return all(
        row[name] == name for name in CONFLICTING_COLUMNS if name not in replaced
    )


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of randomly sampled common English words."""
    rng = random.Random(seed)
    words = rng.choices(_COMMON_WORDS, k=num_words)
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").translate(_ASCII_LOWER_TABLE)


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", split_normalized_words(text))


def tokenizer_file(filename: str) -> str:
    """Return the path to a public tokenizer vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(
    filename: str, texts: Iterable[str | None], eos_id: int = 2
) -> list[list[int]]:
    """Encode each full text directly with the ``tokenizers`` library and append ``eos_id``."""
    encodings = Tokenizer.from_file(tokenizer_file(filename)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]
