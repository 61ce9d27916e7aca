"""Small synthetic corpora for tests."""

import os
import random
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from changeflow.llm.vocabularies import BYTE_BPE_FILE
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\n\r\x0b\x0c",
        "\0",
        "x",
        "12 345 ?!",
        "😀 😀😀",
        "ǅ İ ß é",
        "e\u0301",
    ),
    *(
        "a\u00a0 b\u2003 \u3000c\u0085 d",
        "  two  spaces \n\n and\r\nbreaks ",
        "it's 'll I'M don't",
    ),
    *(
        "<|endoftext|>",
        "a  <|endoftext|>b<|endoftext|> <|endoftext",
        "日本語のテキスト。 中文",
        "\u0301",
    ),
]
# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    anchor at block bucket count cuts draw epoch fingerprint host id item_id keep_id kept key
    lang_pred n_tokens name node path rank root row rows rule salt score size spans start taken
    template times tokens toxic verdict width
""".split()


def create_documents_df(spark, rows) -> DataFrame:
    """Create a DataFrame from rows null-padded to ``DOCUMENT_SCHEMA`` and add conflicting columns."""
    padded = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(create_df(spark, padded, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri do pe vu"
) -> str:
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    )


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def get_reference_token_ids(
    text: str | None, tokenizer: str = BYTE_BPE_FILE
) -> list[int]:
    return _load_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
