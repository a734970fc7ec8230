"""Reply structure of messages from the text that they quote, in Spark SQL functions only.

A quoted line starts with one ``>`` for each level.  A passage is a run of lines of one level between blank
lines.  What one message quotes, another one wrote: the hash of a quoted passage, normalised, meets the hash
of the passages that messages wrote themselves, in whatever folder.  The message quoted at level 1 is the parent, that of the
deepest level the oldest one known, and the levels tell the place in the order of replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir

MARKS = r"^((?:[ \t]*>)+)"
# A text is told from others of the same words by what it quotes in turn, this many levels down.
CONTEXT = 3
# Passages of one text that stand up to this far from each other are also looked up together.
REACH = 3


def _level(line: str | F.Column) -> F.Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"[^>]", ""))


def passages(messages: DataFrame) -> DataFrame:
    """(message_id, sent, passages) of every message: an array of (level, name); level 0 is the message's own text.

    ``name`` is a hash of the words of the passage without case, so a quotation may be wrapped anew.
    """
    lines = F.transform(
        F.split(F.regexp_replace(F.coalesce("text", F.lit("")), "\r\n?", "\n"), "\n"),
        lambda x: F.struct(_level(x).alias("level"), F.trim(F.regexp_replace(F.regexp_replace(x, MARKS, ""), r"[\s\x02\x03]+", " ")).alias("words")),
    )

    def join(x: F.Column, i: F.Column) -> F.Column:
        """A line as it continues its passage, or behind the mark that starts one."""
        before = F.get(F.col("lines"), i - 1)
        starts = (i == 0) | (before.level != x.level) | (before.words == "")
        return F.when(x.words == "", "").when(starts, F.concat(F.lit("\x02"), x.level, F.lit("\x03"), x.words)).otherwise(F.concat(F.lit(" "), x.words))

    joined = messages.select("message_id", "sent", lines.alias("lines")).select("message_id", "sent", F.array_join(F.transform("lines", join), "").alias("joined"))
    level, words = (lambda x: F.substring_index(x, "\x03", 1).cast("int")), (lambda x: F.substring_index(x, "\x03", -1))
    found = F.transform(F.filter(F.split("joined", "\x02"), lambda x: x != ""), lambda x: F.struct(level(x).alias("level"), F.xxhash64(F.lower(words(x))).alias("name")))
    return joined.select("message_id", "sent", found.alias("passages"))


def own_text(text: str) -> F.Column:
    """The text without quoted lines, and without blank lines at its ends."""
    lines = F.filter(F.split(F.regexp_replace(F.coalesce(text, F.lit("")), "\r\n?", "\n"), "\n"), lambda x: _level(x) == 0)
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")


def _to_first(links: DataFrame) -> DataFrame:
    """Follow (message_id, parent, conversation, depth) to the first message of each conversation.

    Mail programs may cut old quotations, so the oldest message quoted may itself quote an older one.  Every
    round doubles the reach.  Messages only quote earlier ones, so there are no circles.
    """
    checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    while True:
        older = links.select(F.col("message_id").alias("conversation"), F.col("conversation").alias("older"), F.col("depth").alias("more"))
        if links.join(older, "conversation", "left_semi").isEmpty():
            return links
        links = links.join(older, "conversation", "left").select(
            "message_id", "parent", F.coalesce("older", "conversation").alias("conversation"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
        ).checkpoint()


def _from_level(level: F.Column) -> F.Column:
    """The passages at a level and down to CONTEXT levels below it, with levels counted from there."""
    near = F.filter("passages", lambda x: (x.level >= level) & (x.level <= level + CONTEXT))
    return F.transform(near, lambda x: F.struct((x.level - level).alias("level"), x["name"].alias("name")))


def _with_keys(texts: DataFrame) -> DataFrame:
    """A row for each ``key`` by which a text and a quotation of it meet, from texts with a column ``parts``.

    A text is looked up as a whole, by each passage, and by two passages near each other.  The first two also go
    together with all that the text quotes one, two and three levels down, which tells it from equal words in
    other conversations.  As older levels may be cut from a quotation, each depth has a key of its own.
    """

    def context(depth: int) -> F.Column:
        return F.xxhash64(F.sort_array(F.filter("parts", lambda x: (x.level > 0) & (x.level <= depth))))

    def pairs(gap: int) -> F.Column:
        return F.transform("own", lambda a, i: F.when(i + gap < F.size("own"), F.xxhash64(a, F.get("own", i + gap), F.lit("pair"))))

    # Both are columns of their own, so that they are worked out once for each text and not for each passage.
    texts = texts.withColumns({
        "own": F.transform(F.filter("parts", lambda x: x.level == 0), lambda x: x["name"]),
        "contexts": F.array_distinct(F.array(*[context(depth) for depth in range(CONTEXT + 1)])),
    })
    whole = F.xxhash64(F.sort_array("own"))
    alone = F.flatten(F.transform(F.array_append("own", whole), lambda a: F.transform("contexts", lambda c: F.xxhash64(a, c))))
    keys = F.array_distinct(F.array_compact(F.concat(alone, *[pairs(gap) for gap in range(1, REACH + 1)])))
    return texts.where(F.size("own") > 0).withColumn("key", F.explode(keys)).drop("own", "contexts")


def _authors(messages: DataFrame) -> DataFrame:
    """(message_id, level, author) of every level at which a message quotes a known one.

    Each key of a quotation leads to the first message that has it, however many have it.  Of these few, the one
    that shares most passages with the quotation is its author.
    """
    found = passages(messages.where("message_id IS NOT NULL")).distinct().checkpoint()
    texts = found.select("message_id", "sent", _from_level(F.lit(0)).alias("parts"))
    by = F.struct("sent", "message_id")
    first = _with_keys(texts).groupBy("key").agg(F.min(by).alias("by"))

    levels = F.array_distinct(F.transform(F.filter("passages", lambda x: x.level > 0), lambda x: x.level))
    quoted = found.select("message_id", "sent", "passages", F.explode(levels).alias("level")).select("message_id", "sent", "level", _from_level(F.col("level")).alias("parts"))
    pairs = _with_keys(quoted).drop("parts").join(first, "key").where(F.col("by") < by)
    pairs = pairs.select("message_id", "level", "by", F.col("by.message_id").alias("author")).distinct()

    names = F.transform("parts", lambda x: F.xxhash64(x.level, x["name"]))  # arrays of numbers are compared in linear time
    theirs = texts.select(F.col("message_id").alias("author"), names.alias("theirs"))
    scored = pairs.join(quoted.select("message_id", "level", names.alias("parts")), ["message_id", "level"]).join(theirs, "author")
    shared = F.size(F.array_intersect("parts", "theirs"))
    return scored.groupBy("message_id", "level").agg(F.min_by("author", F.struct(F.negative(shared), "by")).alias("author"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Return one row for every row of messages (message_id, folder, sent, text), in conversations.

    Columns: message_id, folder, conversation (its first message), depth (0 for
    one that quotes nothing known), parent (the message quoted at the least level, or null), sent, and text
    without quotations.  Reading a conversation by depth and sent gives its order of replies.

    Passages meet over all messages, as a reply and its original are often filed in different folders.  Of
    several messages sent before the quotation, the one that shares most passages with it counts as its author,
    and among equals the first sent.  Rows with a null message_id are returned unlinked, and repeated rows each.
    """
    checkpoint_dir(messages.sparkSession)
    links = _authors(messages).groupBy("message_id").agg(
        F.min_by("author", "level").alias("parent"), F.max_by("author", "level").alias("conversation"), F.max("level").alias("depth"),
    )
    links = _to_first(links)
    return messages.select("message_id", "folder", "sent", own_text("text").alias("text")).join(links, "message_id", "left").select(
        "message_id", "folder", F.coalesce("conversation", "message_id").alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"), "parent", "sent", "text",
    )
