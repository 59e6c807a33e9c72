"""Synthetic texts for tests, including deliberately malformed ones."""

import random

import pyarrow.parquet as pq

Document = tuple[int | None, str | None]

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SYLLABLES = "an be ci do eu fa gü hi jo ka lé mi ño or pu ra so ti ul ve".split()
CONFLICTING_COLUMN_NAMES = (
    "_pool block bucket class_id count found ids key kept length place position row score shard "
    "start statistics version word"
).split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words."""

    def generate_word() -> str:
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + separator

    return "".join(generate_word() for _ in range(num_words)).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [generate_prose(rng, 1)] * rng.randint(
            0, 1
        )
    return " ".join(words)


def generate_edge_case_documents(rng: random.Random) -> list[Document]:
    """Generate null, empty, blank, very long and unusual texts, plus a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\n ",
        "one",
        "  two  spaces\t\ttabs \r\n and\x0bmore\x1c \n\n",
        "It's 12,345.67 ΟΔΟΣ İstanbul ﬁne é ́x  y \n　 z\u0085 !",
        "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff \x00 ▁mark <s></s> <0x41> <|endoftext|> x<|endoftext|>",
        "same line\n\nsame line\n \n \nsame line \nsame line",
        "ab" * 3000,
        " " * 700 + "gap" + " " * 37 + "=" * 100,
        "echo " * 40,
        generate_prose(rng, 30_000),
        *[generate_prose(rng, rng.randint(1, 400)) for _ in range(30)],
    ]
    documents = [(3 * i - 5, text) for i, text in enumerate(texts)]
    rng.shuffle(documents)
    return [*documents, documents[-1], (None, generate_prose(rng, 20))]


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
