"""Small test corpora. All text, credentials and personal details here are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
}
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key words host path rule token block copies row score features trusted fingerprint size "
    "key pool weight spans passed kept unwanted redaction planned rewritten count span needed"
).split()


def generate_text(seed, n_words, vocab_size=3000):
    """Generate synthetic words with a long-tailed distribution, about twelve per line."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    syllables = "ka lo mi ne su ta ré wo zü bi".split()
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return "".join(
        word + (".\n" if rng.random() < 0.08 else " ") for word in words
    ).strip()


def write(folder, extra_columns=(), **tables):
    """Write the corpus tables as Parquet, leaving unspecified ones empty, and return the directory."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, ())
        ]
        table = pa.Table.from_pylist(rows, schema)
        for column in extra_columns:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def read(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def create_documents_df(spark, texts):
    """Create a documents DataFrame with IDs starting at 0, spread over a few partitions."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def build_edge_case_tables():
    """Build tables with nulls in every column, blank and very long texts, and duplicate texts, rows and IDs."""
    passage = generate_text("passage", 70)
    item = generate_text("item", 13)
    long_item = generate_text("long item", 60)
    secrets = (
        "😀 é PassWord = 'hunter2hunter2' token=short token=token= abcdefghij API_KEY:abcdefgh "
        f"AKIA{'Q7' * 8} AKIASHORT {'ab12' * 8} {'f' * 31} secret=\"{'0c' * 20}\" ghp_{'x1' * 18}"
    )
    texts = [generate_text(seed, 60 + 7 * seed) for seed in range(40)]
    texts += [
        None,
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two WORDS",
        "a b c \x00 É é\x85",
    ]
    texts += [
        texts[30],
        texts[30].upper(),
        texts[39] + " more",
        generate_text("very long", 60_000),
    ]
    texts += [
        f"{generate_text(seed, 30)}\n{passage}\n{generate_text(-seed, 5)}"
        for seed in (101, 102, 103)
    ]
    texts += [f"{passage} {passage}", "spam " * 300, "spam " * 80, "x" * 200_000]
    texts += [
        "same line\nsame line\n \n \nsame line\r\n" + generate_text(104, 60),
        "### $$$ <a|b> " * 30,
    ]
    texts += [
        item,
        f"{generate_text(105, 300)} {item.replace(' ', ' - ')}",
        f"k {long_item[:200]} k",
    ]
    texts += [
        "What is 2+2? " + generate_text(106, 20),
        "solo, " + generate_text(107, 19),
        secrets,
        secrets * 50,
    ]
    texts += [
        f"{generate_text(108, 90)} token={'z9' * 8} call +1 (202) 555-0143 {generate_text(109, 90)}"
    ]
    sources = ["big", "big", "Zed", "é", None, "a"]
    documents = [
        (
            3 * i - 20,
            text,
            i % 5 and "en" or None,
            sources[i % 6],
            text and len(text) or None,
        )
        for i, text in enumerate(texts)
    ]
    documents += [
        documents[5],
        documents[5],
        documents[-1],
        documents[-3],
        documents[52],
    ]
    documents += [
        (None, texts[31]),
        (None, secrets + " "),
        (None, None),
        (None, passage),
    ]
    documents += [
        (documents[6][0], secrets),
        (documents[7][0], item),
        (2**62, texts[32]),
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "http://net/",
        "http://example.net",
        "HTTP://A.Example.NET/en/x?q=/de/",
        "http://badexample.net/en/",
        "http://example.net/EN/",
        "http://example.net:80/",
        "http://example.com/de",
        "http://example.com/de/#x",
        "http://example.com?/de/",
        "http://exampleXcom/de/",
        "http://É.org/fr/\n",
        "http://a\n.net/x",
        "http://x.io/example.net/en/",
        "://net/://org/fr/",
        "http://" + "a." * 5000 + "org/fr/" + "b/" * 5000,
    ]
    positive_labels = [(row[0], 1) for row in documents[:40]]
    items = [item, long_item, "what is 2 2", "Solo!", None, "?!", "spam " * 20]
    return {
        "documents": documents,
        "labels": [*positive_labels, (None, 1), (-20, 1), (1, None), (5, 0)],
        "benchmark": [*enumerate(items, start=8), (8, item), (None, texts[12][:150])],
        "pages": [*enumerate(urls), (3, urls[3]), (None, urls[5]), (None, urls[3])],
    }
