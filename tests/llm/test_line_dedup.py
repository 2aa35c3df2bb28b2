import random

from pyspark.sql import functions as F

from costbook.llm.line_dedup import dedupe_lines


def expected(texts):
    seen, out = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if not "".join(window).strip():
                continue
            if window in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(window)
        out.append((len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text))
    return out


def test_equals_a_lookup_of_every_window(documents):
    rng = random.Random(5)
    texts = ["\n".join(rng.choice(["a", "b", "c", "", " ", "é"]) for _ in range(rng.randrange(12))) for _ in range(60)]
    texts += [None, "", "one\ntwo", "\n\n\n\n", "\n\n\n\n", "k\nl\nm", "k\nl\nm"]
    docs = documents(texts).withColumn("first", F.lit(1)).withColumn("n_removed", F.lit("old"))
    got = {r.doc_id: (r.n_removed, r.text) for r in dedupe_lines(docs).collect()}
    assert got == dict(enumerate(expected(texts)))


def test_other_columns_stay(documents):
    docs = documents([("a\nb\nc", "en", "web")]).withColumn("first", F.lit(7))
    row = dedupe_lines(docs).first()
    assert (row.lang, row.source, row.first, row.n_removed) == ("en", "web", 7, 0)


def test_empty_table(documents):
    assert dedupe_lines(documents([])).count() == 0
