import random

import pytest

SCHEMA = "doc_id long, text string, source string, id string, content string"


@pytest.fixture(scope="session")
def texts():
    """Invented texts for the tests: words, copies, repeated passages and odd cases."""
    rng = random.Random(5)
    words = ["lorem", "Ipsum", "dolor.", "été", "straße", "42", "x!", "amet", "sit,", "elit"] + [f"w{i}" for i in range(80)]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, line = sentence(120), sentence(12)
    out = [sentence(rng.randint(1, 150)) for _ in range(30)]
    out += [out[3], out[3].upper(), out[4] + " end", "", None, " \n ", "a", "\n" + line]
    out += [sentence(20) + "\n" + line + " \n" + sentence(9) for _ in range(6)]
    out += [sentence(30) + " " + passage + " " + sentence(25) for _ in range(4)]
    base = sentence(200).split()
    out += [" ".join(base), " ".join(base[:90] + ["changed"] + base[91:]), " ".join(base[:60] + ["other", "words"] + base[62:])]
    return out + ["und " * 400, line + "\n" + line + "\n" + line]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns whose names the operators also use inside."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
