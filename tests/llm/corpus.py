"""Small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import math
import random

import numpy as np
import pyarrow.parquet as pq

from tallyweir.llm.tables import SCHEMAS
from tallyweir.llm.token_shards import read_layout, read_sequences
from tests.helpers import create_df, write_parquet

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "zü", "pi"]
PROFANE_WORDS = ["grumblewort", "snarkface", "blighter"]
# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "row",
    "copies",
    "n_rows",
    "score",
    "size",
    "spans",
    "position",
    "node",
    "index",
    "col",
    "a.b",
]


def prose(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def rude(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(PROFANE_WORDS))
    return " ".join(words)


def create_documents_df(spark, rows):
    return create_df(spark, rows, SCHEMAS["documents"])


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or None
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def decode_stored_texts(shard_dir, vocabulary):
    """Undo the training shuffle and decode the token stream into document texts."""
    layout = read_layout(shard_dir)
    sequences = np.array(list(read_sequences(shard_dir)))
    tokens = sequences[layout.order.apply(np.arange(len(sequences)))].ravel()
    assert (tokens[layout.n_tokens :] == layout.end_id).all()
    tokens, encoding = tokens[: layout.n_tokens], vocabulary.encoding()
    end_offsets = np.flatnonzero(tokens == layout.end_id) + 1
    return [
        encoding.decode(ids[:-1].tolist()) for ids in np.split(tokens, end_offsets)[:-1]
    ]


def write_corpus(data_dir, **tables):
    """Write all corpus tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(f"{data_dir}/{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def edge_case_tables():
    """Build tables covering nulls in every column, empty and very long texts, ties and duplicate rows."""
    shared_passage = prose("shared", 60)
    benchmark_text = prose("item", 25)
    long_text = prose("long", 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ÉCOLE école İ\u00a0x \x1c \0 \U0001f600",
        f"{prose(1, 30)} {shared_passage} {prose(2, 5)}",
        "\r\n " + shared_passage.replace(" ", " \t") + "\f",
        "la " * 90,
        "tick tock " * 40,
        f"{prose(3, 40)}, {benchmark_text.replace('k', 'K')}!",
        f"{long_text} {shared_passage} a.b@mail.example.com_x@y.example {benchmark_text} 10.0.0.1.5 Token='abc123/+=' {'f' * 24}",
        long_text + " end",
        "\U0001f600 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (555) 010-9999, +12, 256.1.1.1 0001.2.3.004 @x.y",
        "\U0001f600 secret: token: abcdefgh API_KEY = short AKIA"
        + "Z9" * 8
        + " AKIA123 pa\u017f\u017fword=abcdefg",
    ]
    docs = [
        (10 + i, text, ["en", None][i % 2], ["a", None, "B"][i % 3], 1)
        for i, text in enumerate(texts)
    ]
    docs += [
        (100 + i, (prose if i % 3 else rude)(f"p{i}", 40), "en", "a", None)
        for i in range(60)
    ]
    docs += [
        (None, f"{shared_passage} nameless", None, None, None),
        (-5, shared_passage, "de", "", 0),
        *[docs[10]] * 2,
        docs[16],
    ]
    vectors = [[1.0, 0.0], [1.0, 0.0], [0.0, 0.0], [], [0.5], [-1.0, 2.0, 3.0]]
    vectors += [None, [None, 1.0], [math.nan], [math.inf]]
    urls = [
        None,
        "",
        "no scheme",
        "HTTP://WWW.Example.COM/en/1?x=/#y",
        "a://b.com",
        "a://İ.net/es/",
        "a://xnet/es/",
    ]
    urls += [
        "a://example.com/en/",
        "a://b.net/FR/?u=b://c.com/",
        "://",
        "a://u@b.net:80/fr/\n",
    ]
    urls += ["a://b.com/" + "x" * 10**5]
    return {
        "documents": docs,
        "labels": [(100 + i, 1, int(i % 3 == 0)) for i in range(60)]
        + [(None, 1, 1), (10, None, None), (100, 0, 0)],
        "benchmark": [
            (2, benchmark_text),
            (2, benchmark_text),
            (10, benchmark_text[:70]),
            (3, "ONE"),
            (4, None),
            (5, "?!"),
            (None, "tick tock"),
        ],
        "embeddings": [(50 * i, vector) for i, vector in enumerate(vectors * 3)]
        + [(None, [1.0]), (0, [1.0, 0.0])],
        "pages": [*enumerate(urls), (None, urls[3]), (3, urls[3])],
    }
