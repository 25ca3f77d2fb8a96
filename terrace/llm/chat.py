"""Format conversations into training windows of a token budget, with a loss mask.

A turn is written as ``<|role|>text<|end|>`` and a newline. The characters ``& < > [ ]``
of roles and texts are written as entities, so no text can forge a marker of this or of
common other templates, and reading back restores every character.

Windows end at turns. Prefix sums of turn tokens give each turn its place: a new window
starts with the first turn beyond each multiple of a step, and with a long turn that no
longer fits. Each later window repeats the leading system turn and the last turns before
it, up to ``history`` tokens. Loss spans cover each assistant text once, where it
is new; repeated turns are masked.

All steps are column functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("[", "&#91;"), ("]", "&#93;"))
END = "<|end|>\n"


def escape(text: Column) -> Column:
    for plain, entity in ENTITIES:
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for plain, entity in reversed(ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def token_estimate(text: Column) -> Column:
    """Words, numbers and signs of a text: a fast stand-in for a tokenizer's count, often too low."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]")).cast("long")


def written(role: Column, text: Column) -> Column:
    """A turn as it stands in a window, markers and entities included; NULL counts as empty."""
    return F.concat(F.lit("<|"), escape(F.coalesce(role, F.lit(""))), F.lit("|>"), escape(F.coalesce(text, F.lit(""))), F.lit(END))


def token_bound(role: Column, text: Column) -> Column:
    """UTF-8 bytes of a turn as written: no byte-level tokenizer makes more tokens of it."""
    return F.octet_length(written(role, text)).cast("long")


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Windows of turns (conv_id, turn, role, text), one row each.

    Returns conv_id, window (rising from 0 or 1, with gaps), text, n_repeated (turns at the start
    of the window that an earlier window has already shown), loss (start and length in characters
    of each span to learn) and n_tokens. A window stays within the budget unless the system turn
    leaves less than three times history or a single turn doesn't fit beside both; turns are never cut.

    tokens is the size of each turn as ``written``: a column of stored counts, or ``token_bound``.
    Without it sizes are estimates, and a tokenizer can find more tokens than the budget.

    Turns go by ``turn``, NULL first; ties go by role and text, and repeated rows stay.
    NULL roles and texts count as empty. Rows with a NULL conv_id form one conversation.
    Other columns are ignored.
    """
    if history < 0 or (budget - history) // 2 < max(history, 1):
        raise ValueError("history must fit three times into the budget")
    conversation = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "n")
    size = token_estimate(F.coalesce("text", F.lit(""))) + 4 if tokens is None else F.coalesce(tokens, token_bound(F.col("role"), F.col("text")))
    leading = (F.col("place") == 1) & (F.col("role") == "system")
    system = F.coalesce(F.max(F.when(leading, F.col("n"))).over(Window.partitionBy("conv_id")), F.lit(0))
    placed = (turns.withColumn("n", size.cast("long"))
              .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "n")
              .withColumn("place", F.row_number().over(conversation))
              .withColumn("before", F.sum("n").over(conversation.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
              .withColumn("room", F.greatest(budget - history - system, F.lit(2 * max(history, 1))))
              .withColumn("bucket", F.floor(F.col("before") / F.floor(F.col("room") / 2)))
              .withColumn("header", F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>")))
              .withColumn("body", escape(F.col("text"))))
    # Only the last turn of a bucket can pass the room; it then gets the odd number after the bucket's.
    first = F.min("before").over(Window.partitionBy("conv_id", "bucket"))
    passes = (F.col("before") > first) & (F.col("before") + F.col("n") - first > F.col("room"))
    placed = placed.withColumn("bucket", 2 * F.col("bucket") + passes.cast("long"))
    buckets = Window.partitionBy("conv_id").orderBy("bucket")
    placed = (placed
              .withColumn("next", F.min(F.struct("bucket", "before")).over(buckets.rangeBetween(1, 3)))
              .withColumn("last_bucket", F.max("bucket").over(Window.partitionBy("conv_id"))))
    own = F.array(F.col("bucket"))
    repeated = (F.when(leading & (F.col("last_bucket") > F.col("bucket")), F.sequence(F.col("bucket") + 1, F.col("last_bucket")))
                .when(~leading & (F.col("next.before") - F.col("before") <= history), F.array(F.col("next.bucket")))
                .otherwise(F.array().cast("array<bigint>")))
    # A long turn can leave buckets without a turn of their own; the system turn alone makes no window.
    shown = placed.select("conv_id", "place", "role", "header", "body", "n", "bucket",
                          F.explode(F.concat(own, repeated)).alias("shown"))
    window = Window.partitionBy("conv_id", "shown")
    line = F.concat("header", "body", F.lit(END))
    shown = (shown.withColumn("new", F.col("shown") == F.col("bucket"))
             .withColumn("any_new", F.max("new").over(window)).where("any_new")
             .withColumn("line", line)
             .withColumn("start", F.sum(F.length("line")).over(
                 window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
                 - F.length("line") + F.length("header")))
    learned = F.when(F.col("new") & (F.col("role") == "assistant"),
                     F.struct(F.col("start").cast("int").alias("start"), F.length("body").alias("length")))
    rows = F.sort_array(F.collect_list(F.struct("place", "line", learned.alias("span"))))
    return (shown.groupBy("conv_id", "shown")
            .agg(rows.alias("rows"), F.count_if(~F.col("new")).alias("n_repeated"), F.sum("n").alias("n_tokens"))
            .select("conv_id", F.col("shown").alias("window"), F.array_join("rows.line", "").alias("text"), "n_repeated",
                    F.filter("rows.span", lambda s: s.isNotNull()).alias("loss"), "n_tokens"))


def read_back(windows: DataFrame) -> DataFrame:
    """The conversations that formatted windows hold, from their text and masks alone.

    Returns conv_id, turns (role and text in order), learned (all text under the loss
    mask, in order) and formatted_chars.
    """
    lines = F.split("text", r"<\|end\|>\n")
    fresh = F.slice(lines, F.col("n_repeated") + 1, F.size(lines) - 1 - F.col("n_repeated"))
    parsed = F.transform(fresh, lambda line: F.struct(
        unescape(F.substring_index(line, "|>", 1).substr(F.lit(3), F.length(line))).alias("role"),
        unescape(line.substr(F.instr(line, "|>") + 2, F.length(line))).alias("text")))
    spans = F.transform("loss", lambda s: unescape(F.col("text").substr(s["start"] + 1, s["length"])))
    parts = windows.select("conv_id", F.struct("window", parsed.alias("turns"), F.array_join(spans, "").alias("learned"))
                           .alias("part"), F.length("text").cast("long").alias("chars"))
    return (parts.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.flatten("parts.turns").alias("turns"),
                    F.array_join("parts.learned", "").alias("learned"), "formatted_chars"))


def chat_digests(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Format conversations, read them back and digest what came back, one row each."""
    back = read_back(format_windows(turns, budget, history, token_bound(F.col("role"), F.col("text"))))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
