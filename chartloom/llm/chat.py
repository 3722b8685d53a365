"""Format conversations for training: typed content parts become text with placeholders.

A message is a list of parts: text, images, audio or documents. A visitor turns
every part into the text that stands for it; media leave a placeholder, and the
attachment it refers to is recorded with its place and the number of tokens that
a model will put there. Marks like ``<|im_start|>`` separate messages. Texts that
hold such marks themselves are escaped, so they can't end a message or begin one,
and ``read_messages`` gives back what went in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.common import keeps_columns, let
from chartloom.llm.ordered import joined_digests

START, END = "<|im_start|>", "<|im_end|>"
#: Type of one content part. Only the fields that its kind needs are set.
PART = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"


def escape(text: Column) -> Column:
    """Text in which no mark can begin: ``<|`` gets a backslash, and so does ``<`` with backslashes before ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A content part that holds only text."""
    return F.from_json(F.lit("{}"), PART).withField("type", F.lit("text")).withField("text", text)


@dataclass(frozen=True)
class PartVisitor:
    """Turns content parts into text. Each kind of part has a method of its name; subclass to change or add kinds.

    A method takes the part and returns its text and the number of tokens that its
    attachment expands to, at least one; null for text. Media without a known
    size count as the smallest.
    """

    patch: int = 28  # pixels a side that make one image token
    audio_rate: float = 25.0  # tokens for a second of audio
    page_tokens: int = 1024  # tokens for a page of a document

    kinds = ("image", "audio", "document")

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(F.coalesce(part["text"], F.lit(""))), F.lit(None)

    def image(self, part: Column) -> tuple[Column, Column]:
        across, down = (F.ceil(F.coalesce(part[side], F.lit(1)) / self.patch) for side in ("width", "height"))
        return F.lit("<|image|>"), across * down

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * self.audio_rate)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.coalesce(part["pages"], F.lit(1)) * self.page_tokens

    def visit(self, part: Column) -> Column:
        """The part's text and tokens as a struct. A part of no known kind is read as text."""
        found = F.struct(self.text(part)[0].alias("body"), F.lit(None).cast("long").alias("tokens"))
        for kind in self.kinds:
            body, tokens = getattr(self, kind)(part)
            found = F.when(part["type"] == kind, F.struct(
                body.alias("body"), F.greatest(tokens, F.lit(1)).cast("long").alias("tokens"))).otherwise(found)
        return found


@keeps_columns("role", "content")
def format_messages(messages: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """Add the training text of every message (role, content); ``content`` is an array of ``PART``.

    formatted    the message between its marks; a conversation's messages, joined
                 in order, are its training text
    loss         where the text to learn from lies in ``formatted`` (start, stop in characters
                 from 0): what assistants say; null for other roles
    attachments  of each media part, in order: type, uri, start (of its placeholder in
                 ``formatted``) and tokens
    tokens       tokens of all attachments

    Parts are joined by line ends: were they not, a mark could form where two
    texts meet. Messages stay rows, so a conversation of any length is never gathered. A
    null role or content counts as empty; null parts are left out. Repeated
    rows and other columns stay.
    """
    visitor = visitor or PartVisitor()
    # A role is one line, so its own line ends are written as %0A.
    role = F.replace(F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    parts = F.filter(F.coalesce("content", F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    seen = F.transform(parts, lambda p: F.struct(p.alias("part"), visitor.visit(p).alias("as")))

    def message(head_seen):
        before, pieces = F.length(head_seen["head"]), head_seen["seen"]
        body = F.array_join(F.transform(pieces, lambda p: p["as"]["body"]), "\n")
        # Walk over the parts once, adding up lengths; only media are noted down.
        walk = F.aggregate(
            pieces, F.struct(before.alias("at"), F.array().cast(
                "array<struct<type string, uri string, start int, tokens bigint>>").alias("found")),
            lambda s, p: F.struct(
                (s["at"] + F.length(p["as"]["body"]) + 1).alias("at"),
                F.when(p["as"]["tokens"].isNull(), s["found"]).otherwise(F.concat(s["found"], F.array(F.struct(
                    p["part"]["type"].alias("type"), p["part"]["uri"].alias("uri"), s["at"].alias("start"),
                    p["as"]["tokens"].alias("tokens"))))).alias("found")))
        return let(F.struct(body.alias("body"), walk.alias("walk")), lambda m: F.struct(
            F.concat(head_seen["head"], m["body"], F.lit(END + "\n")).alias("formatted"),
            F.when(F.col("role") == "assistant", F.struct(before.alias("start"), (before + F.length(m["body"])).alias("stop"))).alias("loss"),
            m["walk"]["found"].alias("attachments")))

    out = messages.withColumn("_message", let(F.struct(head.alias("head"), seen.alias("seen")), message))
    return out.select(*messages.columns, "_message.*").withColumn(
        "tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def plain_text(body: Column) -> Column:
    """The text parts of a formatted stretch, without placeholders, as they were before escaping."""
    return unescape(F.regexp_replace(body, r"\n<\|[a-z]+\|>|<\|[a-z]+\|>\n?", ""))


def read_messages(formatted: Column) -> Column:
    """The messages (role, text) of a training text of one or more messages, found by their marks alone."""
    def message(piece):
        role = unescape(F.replace(F.replace(F.substring_index(piece, "\n", 1), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))
        body = F.substring_index(piece, END, 1)
        return F.struct(role.alias("role"), plain_text(F.substr(body, F.instr(body, "\n") + 1)).alias("text"))
    return F.transform(F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != ""), message)


def formatting_report(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and check them by reading the result back.

    Returns for every conv_id: n_turns found in the training text;
    turns_sha256 of their ``role\\ntext\\n`` lines; loss_chars and loss_sha256 of all text to learn
    from; formatted_chars, the length of the training text. Rows follow one
    another by turn, nulls first, then role and text; a null text is empty.
    """
    rows = format_messages(turns.select("conv_id", "turn", "role", "text", F.array(text_part(F.col("text"))).alias("content")))
    learnt = F.substr("formatted", F.col("loss.start") + 1, F.col("loss.stop") - F.col("loss.start"))
    read = rows.select("conv_id", "turn", "role", "text", "formatted", plain_text(learnt).alias("loss"),
                       read_messages(F.col("formatted")).alias("found"))
    read = read.withColumn("turns", F.array_join(F.transform(
        "found", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), ""))
    counts = read.groupBy(F.col("conv_id").alias("_conv")).agg(F.sum(F.size("found")).alias("n_turns"))
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    digests = joined_digests(read, "conv_id", order, ["turns", "loss", "formatted"])
    return digests.join(counts, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
