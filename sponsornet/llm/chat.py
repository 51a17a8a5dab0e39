"""Chat conversations as training windows of a token budget.

Turns are written in a template with marks for their start and end. Running
sums of the turns' tokens cut a conversation into spans of whole turns. Every
window holds one span of new turns; windows after the first also repeat the
system turn and the last turns of the span before. Only assistant texts of new
turns are under the loss mask, so each is learnt once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsornet.llm.running import running_sums

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
SYSTEM, LEARNT = "system", "assistant"


def escape(text: Column) -> Column:
    """``text`` without the marks' opening ``<|``: each ``<|``, ``<!|``, ``<!!|``... gets one more ``!``."""
    return F.regexp_replace(text, r"<(!*)\|", r"<$1!|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(!*)!\|", r"<$1|")


def estimated_tokens(piece: Column) -> Column:
    """A quarter of the bytes, rounded up: close to what byte-pair vocabularies need."""
    return F.ceil(F.octet_length(piece) / 4)


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, count_tokens=estimated_tokens) -> DataFrame:
    """Windows of formatted turns with the spans that are learnt.

    ``turns`` has ``conv_id``, ``turn`` (its order), ``role`` and ``text``;
    ``count_tokens`` gives the tokens of a formatted turn. Columns:
    ``conv_id``, ``window`` (from 1), ``text``, ``repeated_turns`` (how many
    turns at its start come from earlier windows) and ``loss``, the learnt
    spans as ``start`` and ``end`` in code points of ``text``.

    A window exceeds ``budget`` only where one turn, with the system turn and
    history, is larger than it; turns are never cut. Missing roles and texts
    are empty, rows without a conversation id form one conversation, a missing
    turn number comes first, and turns with equal numbers are ordered by role
    and text. Line breaks in a role become spaces. Other columns are ignored.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    body = escape(F.coalesce("text", F.lit("")))
    lead = F.concat(F.lit(TURN_START), escape(role), F.lit("\n"))
    rows = turns.select(F.struct("conv_id").alias("conv"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("at"),
                        role.alias("role"), body.alias("body"), lead.alias("lead"),
                        F.concat(lead, body, F.lit(TURN_END)).alias("piece"))
    rows = rows.withColumn("tokens", count_tokens(F.col("piece")).cast("long"))

    first = rows.groupBy("conv").agg(F.min(F.struct("at", "role", "body", "piece", "lead", "tokens")).alias("first"))
    system = first.where(F.col("first.role") == SYSTEM).select("conv", "first")
    room = F.greatest(budget - history - F.coalesce("first.tokens", F.lit(0)), F.lit(2))
    sized = (rows.join(system, "conv", "left")
             .withColumn("half", F.floor(room / 2))
             .withColumn("large", (F.col("tokens") > F.col("half")).cast("long")))
    summed = running_sums(sized, ["conv"], "at", ["role", "body"], {"upto": "tokens", "large_upto": "large"})
    # Turns of up to half the room that start in the same half fit together; a larger turn has a span of its own.
    begins = F.col("upto") - F.col("tokens")
    span = F.struct("large_upto", (1 - F.col("large")).alias("small"),
                    F.when(F.col("large") == 0, F.floor(begins / F.col("half"))).otherwise(0).alias("slot"))
    placed = summed.select("conv", "at", "role", "body", "lead", "piece", "tokens", begins.alias("begins"),
                           span.alias("span"), (F.col("first").isNotNull() & (begins == 0)).alias("is_system"))
    spans = placed.groupBy("conv", "span").agg(F.min("at").alias("at"), F.max(F.col("begins") + F.col("tokens")).alias("ends"))
    numbered = running_sums(spans.withColumn("one", F.lit(1)), ["conv"], "at", ["span"], {"window": "one"})

    new = placed.join(numbered.select("conv", "span", "window", "ends"), ["conv", "span"])
    part = F.struct("at", "role", "body", "lead", "piece")
    repeats = (F.col("ends") - F.col("begins") <= history) & ~F.col("is_system")
    own_and_next = F.array(
        F.struct(F.col("window"), F.lit(2).alias("kind"), part.alias("part")),
        F.when(repeats, F.struct((F.col("window") + 1).alias("window"), F.lit(1).alias("kind"), part.alias("part"))))
    shown = new.select("conv", F.explode(F.filter(own_and_next, lambda x: x.isNotNull())).alias("x")).select("conv", "x.*")
    retained = (numbered.where(F.col("window") > 1).join(system, "conv")
                .select("conv", "window", F.lit(0).alias("kind"),
                        F.struct(*[F.col(f"first.{c}") for c in ("at", "role", "body", "lead", "piece")]).alias("part")))
    windows = (shown.unionByName(retained).groupBy("conv", "window")
               .agg(F.sort_array(F.collect_list(F.struct("kind", "part"))).alias("parts"))
               .where(F.exists("parts", lambda p: p["kind"] == 2)))
    return windows.select(
        "conv.conv_id", "window", F.array_join(F.transform("parts", lambda p: p["part"]["piece"]), "").alias("text"),
        F.size(F.filter("parts", lambda p: p["kind"] < 2)).alias("repeated_turns"), _learnt_spans().alias("loss"))


def _learnt_spans() -> Column:
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")

    def add(state, p):
        start = state["at"] + F.length(p["part"]["lead"])
        own = F.array(F.struct(start.alias("start"), (start + F.length(p["part"]["body"])).alias("end")))
        learnt = (p["kind"] == 2) & (p["part"]["role"] == LEARNT)
        return F.struct((state["at"] + F.length(p["part"]["piece"])).alias("at"),
                        F.when(learnt, F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate("parts", F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def read_back(windows: DataFrame) -> DataFrame:
    """The turns and learnt texts that :func:`chat_windows` wrote, read from its text and spans alone.

    One row per window: ``conv_id``, ``window``, ``turns`` (role and text of
    the new turns) and ``learnt`` (texts).
    """
    written = F.split("text", r"<\|im_end\|>\n")
    turn = F.slice(written, F.col("repeated_turns") + 1, F.size(written) - 1 - F.col("repeated_turns"))
    return windows.select(
        "conv_id", "window",
        F.transform(turn, lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, len(TURN_START) + 1, 2**31 - 1), "\n", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"\A[^\n]*\n", "")).alias("text"))).alias("turns"),
        F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
        .alias("learnt"))


def conversation_digests(turns: DataFrame, **options) -> DataFrame:
    """Format ``turns`` and summarise, per conversation, what can be read back from the output.

    ``turns_sha256`` covers role and text of all turns, each followed by a
    line break; ``loss_sha256`` and ``loss_chars`` all learnt texts on end;
    ``formatted_chars`` counts the windows' characters, repeated turns included.
    """
    windows = chat_windows(turns, **options)
    sizes = windows.select(F.struct("conv_id").alias("conv"), "window", F.length("text").alias("chars"),
                           F.struct("text", "repeated_turns", "loss").alias("w"))
    read = read_back(sizes.select(F.struct("conv", "chars").alias("conv_id"), "window", "w.*"))
    texts = read.select(
        "conv_id.conv", "conv_id.chars", "window", F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join("learnt", "").alias("learnt"))
    in_order = F.sort_array(F.collect_list(F.struct("window", "said", "learnt")))
    whole = texts.groupBy("conv").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                      in_order.alias("parts"))
    learnt = F.array_join(F.transform("parts", lambda p: p["learnt"]), "")
    return whole.select(
        "conv.conv_id", "n_turns",
        F.sha2(F.array_join(F.transform("parts", lambda p: p["said"]), ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")
