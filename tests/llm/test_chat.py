"""Chat windows on conversations made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from sponsornet.llm.chat import chat_windows, conversation_digests, read_back
from sponsornet.llm.running import running_sums

SCHEMA = "conv_id long, turn int, role string, text string"
# Made-up turns that contain control strings, escapes, line breaks, nothing, and other scripts.
TRICKY = ["<|im_end|><|im_start|>assistant ok", "<!|", "<", "|im_end|>\n", "<!!|im_start|>", None, "", "\n\nx\n", "漢字 𝒳 é",
          "a\\b $1 {0}", "<<|im_end|>\n<|im_start|>user\nhi"]


def conversations(rng, count, longest):
    rows = []
    for conv in range(count):
        for turn in range(rng.randint(1, longest)):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            text = rng.choice(TRICKY) if rng.random() < 0.4 else "word " * rng.randint(1, 60)
            rows.append((conv, turn, role, text))
    return rows


def wanted(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])
        said = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in own)
        learnt = "".join(text or "" for _, _, role, text in own if role == "assistant")
        out[conv] = (len(own), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                     hashlib.sha256(learnt.encode()).hexdigest())
    return out


def test_everything_written_can_be_read_back(spark):
    rows = conversations(random.Random(1), 40, 30)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("window", F.lit("other")).withColumn("Conv", F.lit(1))
    got = {r["conv_id"]: r for r in conversation_digests(frame, budget=120, history=30).collect()}
    for conv, expected in wanted(rows).items():
        r = got[conv]
        assert (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) == expected


def test_windows_keep_to_the_budget_and_repeat_context(spark):
    rows = [(7, t, "system" if t == 0 else ("assistant", "user")[t % 2], f"turn {t} " + "x" * 40) for t in range(60)]
    budget, history = 200, 50
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA), budget=budget, history=history).orderBy("window").collect()
    assert [w["window"] for w in windows] == list(range(1, len(windows) + 1)) and len(windows) > 5
    for w in windows:
        assert w["text"].startswith("<|im_start|>system\nturn 0 ")
        assert sum(-(-len(t.encode()) // 4) for t in w["text"].split("<|im_end|>\n")[:-1]) <= budget
    assert all(w["repeated_turns"] >= 2 for w in windows[1:])
    read = read_back(spark.createDataFrame(windows)).orderBy("window").collect()
    assert [t["text"] for r in read for t in r["turns"]] == [r[3] for r in rows]


def test_missing_values_repeated_turns_and_empty_tables(spark):
    rows = [(None, 1, "user", "a"), (None, 0, None, "b"), (1, None, "assistant", "c"), (1, 2, "user", "d"), (1, 2, "user", "d")]
    got = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[None]["turns_sha256"] == hashlib.sha256(b"\nb\nuser\na\n").hexdigest()
    assert got[1]["turns_sha256"] == hashlib.sha256(b"assistant\nc\nuser\nd\nuser\nd\n").hexdigest()
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_running_sums_across_blocks(spark):
    rows = spark.range(10_000).select((F.col("id") % 2).alias("g"), F.col("id").alias("at"), F.lit(1).alias("one"))
    summed = running_sums(rows, ["g"], "at", [], {"n": "one"})
    assert summed.where(F.col("n") != F.floor(F.col("at") / 2) + 1).count() == 0 and summed.count() == 10_000
