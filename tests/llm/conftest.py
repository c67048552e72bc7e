import os
import random

import pytest

from postlens.llm.jobs import tokenizer_json

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, part string"


def made_texts() -> list:
    """Made-up texts: plain, copied, empty, null, odd white space and marks, several scripts, one very long."""
    draw = random.Random(5)
    words = "the of and data Tables running über café niño wasn't it's don't 12 3.5 x,y (ok) naïve ß".split()
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " more", "", None, " ", "\n\n  \t x  ", "a  b   c \n d", "'s's ''re 'll", "日本語 テキスト ½ ４５"]
    texts += ["<|endoftext|> in a text<|endoftext|>", "x\x00y \x01 z", "é" * 30 + "́", "a" * 2000, "  b 　c", " ".join(draw.choices(words, k=9000))]
    return texts


@pytest.fixture(scope="session")
def texts():
    return made_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with columns whose names operators use inside."""
    rows = [(i, text, "en", None if i % 7 == 0 else f"s{min(i % 9, 3)}", len(text or ""), "ids", "part") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def byte_level():
    return tokenizer_json("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_level():
    return tokenizer_json("word_bpe_49k.json")


@pytest.fixture
def folder(tmp_path):
    return os.path.join(tmp_path, "work")
