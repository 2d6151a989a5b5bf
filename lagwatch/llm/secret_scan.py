"""Secret scan: known shapes of credentials, and strings too random to be text.

Known shapes are assignments to a password-like name, access key ids and long
hexadecimal strings.  Beside these, every unbroken run of 20 or more key
characters goes through a battery of randomness tests in the encoding it seems
to use: chi-squared uniformity over that alphabet, runs above and below its
middle, and serial correlation of neighbouring characters.

Short strings pass such tests easily, so passing is not enough.  Each string
that passes is also weighed on its own: how much likelier its characters are
when drawn at random than when somebody wrote words, names, paths or numbers.
Text rarely reaches a high ratio (one in ``r`` reaches ``r``), so among all
strings of about the same length a bar is set above which at most
``FALSE_SHARE`` of the reported ones are expected to be text.  The bar rises
with the logarithm of their number only, so a single key stands out among many
paths.  Random decimals hardly differ from written numbers and need about a
hundred digits.

Everything is DataFrame expressions.  Positions are counted in code points,
end exclusive.  Defined cases: a null text counts as empty and has no spans;
repeated rows are reported like any other; other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagwatch.llm.common import stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

VALUE = r"[A-Za-z0-9+/_.=-]+"
ASSIGNMENT = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE})"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
KEY_LIKE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

#: Encoding, test of a string, and its alphabet in order.
ENCODINGS = (
    ("decimal", "^[0-9]+$", "0123456789"),
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("letters", "^([a-z]+|[A-Z]+)$", "abcdefghijklmnopqrstuvwxyz"),
    ("base32", "^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Alphabets that a string's encoding is chosen from; hex and letters come in two cases.
ALPHABETS = 7
#: Standard deviations from what random strings show at which a test turns a string down (about 1 in 1,000 each).
CRITICAL = 3.1
FALSE_SHARE = 0.01
#: Matches of a text whose positions are worked out together.
PART = 64

#: How rare each letter is after another one in written words and identifiers, in steps of 0.75 of the natural
#: logarithm: a row for each letter before it, the last row for the start of a word.
RARITY = """
74447748596343949332567668 35563668347266369446388658 37563673593456269453578969 35542567387456459445566769
46445557697443656233756469 46554378298465259445487959 46561664397454559345578978 27662677396556369454577969
55444549898442359533859695 36452677486666358636375989 44552556387555558535566979 36652667397377369644468759
24552678397457339646578979 37433437496665469632557979 55447568596442549244455789 37563675497367347353577959
66555678598456866555177999 36552658396655369444567959 47462674395556447632476958 36462574396566459344577748
54453559498332749333989799 27571678398656569655887889 26553664297554358346777789 56453567494536537632767569
45454567487434528534666877 37671786498567479766687855 44344445466444547434555487
""".split()
#: Chance that a capital, small letter, digit or sign is followed by one of each in long names and paths.
FOLLOWS = ((0.71, 0.12, 0.02, 0.15), (0.03, 0.82, 0.02, 0.13), (0.02, 0.16, 0.68, 0.14), (0.30, 0.61, 0.07, 0.02))
#: Share of zeros in written numbers, which are often round.
ZEROS = 0.385


def _running_sums(sizes: Column, start: Column) -> Column:
    """``start``, and ``start`` plus the first one, two, ... of ``sizes``."""
    return F.aggregate(sizes, F.array(start), lambda sums, size: F.array_append(sums, F.element_at(sums, -1) + size))


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans (start, rank, end, value) of a pattern's matches, leftmost first.

    The pieces between matches and the matches themselves alternate, so their
    running lengths are the positions.  An array is copied whenever it grows;
    therefore sums run within parts of ``PART`` matches and over the parts, and
    a text with very many matches takes time in proportion to them.
    """
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )
    # The last piece has no match behind it.
    sized = F.transform(
        F.filter(pairs, lambda p: p["match"].isNotNull()),
        lambda p: F.struct(
            (F.length(p["before"]) + F.length(p["match"])).alias("step"), F.length(p["match"]).alias("length"), p["match"].alias("value")
        ),
    )

    def in_parts(matches: Column) -> Column:
        number = F.ceil(F.size(matches) / PART).cast("int")
        return F.transform(F.sequence(F.lit(1), number), lambda i: F.slice(matches, (i - 1) * PART + 1, PART))

    def placed(part: Column, start: Column) -> Column:
        ends = F.slice(_running_sums(F.transform(part, lambda m: m["step"]), start), 2, F.size(part))
        return F.zip_with(
            part,
            ends,
            lambda m, end: F.struct(
                (end - m["length"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), m["value"].alias("value")
            ),
        )

    def walked(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, m: total + m["step"]))
        starts = F.slice(_running_sums(lengths, F.lit(0)), 1, F.size(parts))
        return F.flatten(F.zip_with(parts, starts, placed))

    # Each array is bound to a name, as the element of an array of one, so that it is made once.
    once = F.transform(F.transform(F.array(sized), in_parts), walked)
    found = F.when(text.rlike(pattern), once[0]).otherwise(empty)
    return found if keep is None else F.filter(found, keep)


def known_shapes(text: Column) -> Column:
    """Spans of assignments, access keys and hexadecimal strings, each kind matched on its own."""
    return F.sort_array(
        F.concat(
            _spans(text, ASSIGNMENT, "assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 1)) >= 6),
            _spans(text, ACCESS_KEY, "access", lambda s: F.length(s["value"]) >= 20),
            _spans(text, HEX, "hex"),
        )
    )


def _written() -> list[float]:
    """Surprise (negative logarithm of the chance) of each base64 character after each other one in written text."""
    signs = ENCODINGS[-1][2]
    small = ENCODINGS[2][2]
    kind = [0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit() else 3 for c in signs]
    result = []
    for before, old in zip(signs, kind, strict=True):
        chances = []
        for c, new in zip(signs, kind, strict=True):
            if new < 2:
                inside = old < 2 and (old, new) != (1, 0)  # a capital after a small letter starts a word
                row = RARITY[small.index(before.lower()) if inside else -1]
                share = math.exp(-0.75 * int(row[small.index(c.lower())])) / sum(math.exp(-0.75 * int(d)) for d in row)
            elif new == 2:
                share = ZEROS if c == "0" else (1 - ZEROS) / 9
            else:
                share = 0.5
            chances.append(FOLLOWS[old][new] * share)
        result += [round(-math.log(chance / sum(chances)), 3) for chance in chances]
    return result


def with_evidence(strings: DataFrame) -> DataFrame:
    """Adds ``evidence``: logarithm of how much likelier random characters give the string than written text does.

    ``strings`` has ``value``, ``encoding``, ``n`` and ``k``.  The first character says nothing.  A number is
    compared with written numbers, since many names are followed by one.
    """
    signs = ENCODINGS[-1][2]
    places = f"transform(filter(split(regexp_replace(translate(value, '-_', '+/'), '=', ''), ''), c -> c <> ''), c -> locate(c, '{signs}'))"
    surprise = f"cast(split('{' '.join(map(str, _written()))}', ' ') as array<double>)"
    digits = FOLLOWS[2][2] / sum(FOLLOWS[2])
    return (
        strings.withColumn("places", F.expr(places))
        .withColumn(
            "written",
            F.expr(
                "aggregate(zip_with(slice(places, 1, n - 1), slice(places, 2, n - 1), (a, b) -> (a - 1) * 64 + b),"
                f" 0D, (sum, pair) -> sum + element_at({surprise}, pair))"
            ),
        )
        .withColumn(
            "evidence",
            F.col("written")
            - (F.col("n") - 1) * (F.log("k") - F.when(F.col("encoding") == "decimal", math.log(digits)).otherwise(0.0))
            - math.log(ALPHABETS),
        )
        .drop("places", "written")
    )


def randomness_tests(strings: DataFrame) -> DataFrame:
    """Adds to strings (column ``value``) the inferred ``encoding`` and the three test scores.

    Scores are standard deviations from what uniformly random strings show; a
    string that has only one half of its alphabet has no runs and scores high.
    """
    encoding, alphabet = F.lit(ENCODINGS[-1][0]), F.lit(ENCODINGS[-1][2])
    for name, test, letters in reversed(ENCODINGS[:-1]):
        encoding = F.when(F.col("value").rlike(test), name).otherwise(encoding)
        alphabet = F.when(F.col("value").rlike(test), letters).otherwise(alphabet)
    written = F.regexp_replace(F.translate("value", "-_", "+/"), "=", "")
    plain = F.when(F.col("encoding").isin("hex", "letters"), F.lower(written)).otherwise(written)
    return (
        strings.withColumns({"encoding": encoding, "alphabet": alphabet})
        .withColumn("plain", plain)
        .withColumn("codes", F.expr("transform(filter(split(plain, ''), c -> c <> ''), c -> locate(c, alphabet))"))
        .withColumns({"n": F.size("codes"), "k": F.length("alphabet")})
        .withColumns(
            {
                "chi": F.expr(
                    "aggregate(sequence(1, k), 0D, (sum, i) -> sum + pow(size(filter(codes, c -> c = i)), 2)) * k / n - n"
                ),
                "high": F.expr("size(filter(codes, c -> c > k / 2))"),
                "turns": F.expr(
                    "aggregate(zip_with(slice(codes, 1, n - 1), slice(codes, 2, n - 1),"
                    " (a, b) -> int((a > k / 2) <> (b > k / 2))), 0, (sum, x) -> sum + x)"
                ),
                "products": F.expr(
                    "aggregate(zip_with(slice(codes, 1, n - 1), slice(codes, 2, n - 1),"
                    " (a, b) -> (a - (k + 1) / 2) * (b - (k + 1) / 2)), 0D, (sum, x) -> sum + x)"
                ),
            }
        )
        .withColumn("mixed", F.expr("2D * high * (n - high)"))
        .withColumns(
            {
                "uniformity": F.expr("(cbrt(chi / (k - 1)) - 1 + 2 / (9D * (k - 1))) / sqrt(2 / (9D * (k - 1)))"),
                "runs": F.expr(
                    "coalesce(abs(turns - mixed / n) / nullif(sqrt(greatest(mixed * (mixed - n), 0D)"
                    " / (double(n) * n * (n - 1))), 0D), 99D)"
                ),
                "serial": F.expr("abs(products) / (sqrt(n - 1) * (k * k - 1) / 12D)"),
            }
        )
        .drop("alphabet", "plain", "codes", "chi", "high", "turns", "products", "mixed")
    )


def random_strings(strings: DataFrame) -> DataFrame:
    """The strings that pass the battery and whose evidence is above the bar for their length."""
    # Ruled lines of equals signs are padding only and have nothing to test.
    strings = strings.filter(F.length(F.regexp_replace("value", "=", "")) > 1)
    tested = with_evidence(randomness_tests(strings)).withColumns(
        {
            "passed": F.greatest("uniformity", "runs", "serial") <= CRITICAL,
            "length_class": F.floor(4 * F.log2(F.col("n"))),
        }
    )
    # Whole steps bound the rows below; beyond 100 any number of strings is outweighed.
    step = F.when(F.col("passed"), F.least(F.floor("evidence"), F.lit(100))).otherwise(0)
    tested = stored(tested.withColumn("step", F.greatest(step, F.lit(0))), "tested-strings")
    steps = tested.groupBy("length_class", "step").agg(F.count(F.lit(1)).alias("strings"))
    of_length = Window.partitionBy("length_class")
    above = F.sum("strings").over(of_length.orderBy(F.desc("step")))
    ranked = steps.select("length_class", "step", above.alias("above"), F.sum("strings").over(of_length).alias("all"))
    enough = (F.col("step") > 0) & (F.col("step") >= F.log(F.col("all") / (FALSE_SHARE * F.col("above"))))
    bars = ranked.filter(enough).groupBy("length_class").agg(F.min("step").alias("bar"))
    # At most four classes for each doubling of the length.
    return tested.filter("passed").join(F.broadcast(bars), "length_class").filter(F.col("step") >= F.col("bar"))


def _apart_from_known(random: DataFrame, scanned: DataFrame) -> DataFrame:
    """The random strings (row, start, rank, end) that share no character with a known shape of their text.

    Both kinds are sorted together, so a text with very many of both is gone
    through once.
    """
    known = scanned.join(random.select("row").distinct(), "row", "left_semi").select("row", F.inline("known"))
    both = random.select("row", "start", "rank", "end").unionByName(known.select("row", "start", "rank", "end"))
    # Both windows grow row by row; one that shrinks would start anew for each row.
    so_far = Window.partitionBy("row").rowsBetween(Window.unboundedPreceding, 0)
    is_known = F.col("rank") < KINDS.index("random")
    before = F.max(F.when(is_known, F.col("end"))).over(so_far.orderBy("start", "rank"))
    behind = F.min(F.when(is_known, F.col("start"))).over(so_far.orderBy(F.desc("start"), F.desc("rank")))
    placed = both.select("*", before.alias("before"), behind.alias("behind")).filter(~is_known)
    return placed.filter("coalesce(before <= start, true) and coalesce(behind >= end, true)")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document (doc_id) its spans (start, rank, end), sorted; ``rank`` is the place in KINDS."""
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select("doc_id", known_shapes(text).alias("known"), _spans(text, KEY_LIKE, "random").alias("runs"))
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    random = random_strings(scanned.select("row", F.explode("runs").alias("run")).select("row", "run.*"))
    added = _apart_from_known(random, scanned).groupBy("row").agg(F.collect_list(F.struct("start", "rank", "end")).alias("added"))
    every = F.concat(
        F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"))),
        F.coalesce("added", F.array().cast("array<struct<start:int,rank:int,end:int>>")),
    )
    return scanned.join(added, "row", "left").select("doc_id", F.sort_array(every).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")
