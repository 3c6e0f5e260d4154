import datetime as dt
import json
import os

from corpusflow.plans.posts import ingest_tweet_lines


def _line(i, **fields):
    # Captured posts are made up for the test.
    made = {"id": i, "created_at": "Fri Jan 06 10:00:00 +0000 2012", "text": f"Post {i}\n  café \U0001f600 ", "user": {"id": 7, "screen_name": "u"}}
    return json.dumps(made | fields, ensure_ascii=i % 2 == 0)


def test_damaged_lines_cost_no_neighbour(spark, tmp_dir):
    big = 2**53 + 1
    lines = [_line(i) for i in range(40)] + [_line(big, received_at="2012-01-06T10:00:01.000123Z", lang="nl", extra=[1])]
    damaged = {i: lines[i][: len(lines[i]) // 2] for i in range(0, 40, 3)}
    odd = [_line(50) + _line(51), _line(52).replace('"', "'"), _line(53, id="x"), _line(54, user=3), "[1]", "null", '{"text": "no id"}', "{"]
    unused = [_line(60, text=None), _line(61, created_at="yesterday")]
    files = os.path.join(tmp_dir, "files")
    os.makedirs(files)
    every = [damaged.get(i, x) for i, x in enumerate(lines)] + odd + unused + ["", " \r", lines[1], damaged[3]]
    for name, part in (("a.json", every[::2]), ("b.json", every[1::2])):
        with open(os.path.join(files, name), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(part))
    posts = os.path.join(tmp_dir, "posts")
    for _ in range(2):  # loading the files again changes nothing
        found = {r.post_id: r for r in ingest_tweet_lines(spark, files, posts).collect()}
        assert set(found) == {i for i in range(40) if i % 3} | {big}
        kept = spark.read.parquet(posts + "-damaged").collect()
        assert sorted(r.line for r in kept for _ in range(r.copies)) == sorted([*damaged.values(), damaged[3], *odd])
        assert {os.path.basename(r.file) for r in kept} == {"a.json", "b.json"}
        assert sorted(r.id for r in spark.read.parquet(posts + "-quarantine").collect()) == [60, 61]
    assert found[1].text == json.loads(lines[1])["text"] and found[1].received_at is None and found[1].user_id == 7
    assert found[big].lang == "nl" and found[big].received_at == dt.datetime(2012, 1, 6, 10, 0, 1, 123)


def test_readable_lines_are_not_stored_beside_their_posts(spark, tmp_dir, monkeypatch):
    files, kept = os.path.join(tmp_dir, "files"), os.path.join(tmp_dir, "kept")
    os.makedirs(files)
    with open(os.path.join(files, "a.json"), "w", encoding="utf-8") as out:
        out.write(_line(1) + "\n" + _line(2)[:20])  # the second line is cut off for the test
    monkeypatch.setattr("corpusflow.plans.posts.new_table_path", lambda spark, name: os.path.join(kept, name))
    ingest_tweet_lines(spark, files, os.path.join(tmp_dir, "posts"))
    rows = spark.read.parquet(os.path.join(kept, "tweet_lines")).collect()
    assert {r.tweet and r.tweet.id: r.line for r in rows} == {1: None, None: _line(2)[:20]}
