"""Personal data in text: well-formed identifiers, and others found by the contexts they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renalwatch.llm.groups import joined_per_key
from renalwatch.llm.lineage import stored

#: What each kind looks like, and what a match must fulfil besides. A match can only begin where a run of its
#: characters does or where the last match ended (\G), so long runs are read once. A pattern that has to look back at every
#: place looks ahead for a digit first, since most places have none.
KINDS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), p -> length(ltrim('0', p)) <= 3 and cast(right(p, 3) as int) <= 255)",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        "length(translate(value, ' -', '')) between 12 and 19 and luhn_check(translate(value, ' -', ''))",
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(regexp_replace(value, '[^0-9]', '')) between 9 and 15",
    ),
}
#: Blanks and digits one by one: these classes meet every character of a text, and Java looks listed characters up in a
#: table but tries ranges in turn.
_BLANKS, _DIGITS = r"\x20\x09\x0A\x0B\x0C\x0D", "0123456789"
#: Digit groups joined by a space, brackets or hyphens, up to a word's end; a longer run of digits stands alone.
_GROUPS = (
    r"[+(\[{<\"]*+[0-9]{1,6}+(?:(?=[ ()\[\]-]) ?[()\[\]-]{0,2} ?[0-9]{2,8}+){1,9}"
    r"(?=[.,;:!?)\]}>\"]*+(?:[\x20\x09-\x0D]|\z))"
)
#: These groups or any word with a digit or an at sign may be an identifier; it counts with four digits or an at sign.
#: Either begins a text or stands behind a blank or an equals sign.
_CANDIDATE = rf"(?:^|(?<=[{_BLANKS}=]))(?:{_GROUPS}|[^{_BLANKS}{_DIGITS}@=]*+[{_DIGITS}@][^{_BLANKS}]*+)"
#: Secrets are known by a long value of letters and digits behind the name of a credential.
SECRET_NAME = r"(token|secret|password|passwd|passphrase|api[_ -]?key|access[_ -]?key)[\"']?\s*[=:]\s*$"
SECRET_VALUE = r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=.-]{20,}$"
#: A context is trusted for a kind from so many different known identifiers and this score on.
LEAST_SEEDS, LEAST_SCORE, ROUNDS = 3, 0.8, 2
_SPAN = "struct<start: int, end: int, value: string, before: string, after: string>"


def _before_each(values: str, step: str, depth: int = 2) -> str:
    """SQL for the running value in front of each element of an integer array, from 0 on.

    ``step`` makes the next value from ``done`` and the element ``v``. An
    array is copied whenever it grows, so the work is done in blocks of 64
    elements and, for their first values, on what each block adds up to.
    """
    def within(block: str, first: str) -> str:
        return f"""aggregate({block}, named_struct('done', {first}, 'all', cast(array() as array<int>)),
            (s, v) -> named_struct('done', transform(array(s.done), done -> {step})[0], 'all', array_append(s.all, s.done)), s -> s.all)"""

    if not depth:
        return within(values, "0")
    totals = f"transform(blocks, block -> aggregate(block, 0, (done, v) -> {step}))"
    blocks = """transform(sequence(0, greatest(size(whole) - 1, 0) div 64), b -> if(size(whole) = 0, cast(array() as array<int>),
        transform(sequence(b * 64, least(b * 64 + 63, size(whole) - 1)), j -> whole[j])))"""
    return f"""transform(transform(array({values}), whole -> {blocks}), blocks ->
        transform(array({_before_each(totals, step, depth - 1)}), firsts ->
            flatten(transform(blocks, (block, b) -> {within('block', 'firsts[b]')})))[0])[0]"""


def _matches(pattern: str) -> str:
    """SQL for all matches in ``text`` with their places in characters and the text around them without other matches.

    Spark returns matches without places, but also the text between them;
    the lengths of both add up to the places. A text without a match is
    searched once only.
    """
    pattern = pattern.replace("\\", "\\\\")
    lengths = "transform(m.found, (f, i) -> length(m.gaps[i]) + length(f))"

    def said(first: str, last: str, side: str) -> str:
        return f"{side}(array_join(transform(sequence({first}, {last}), j -> {side}(m.gaps[j], 60)), ' '), 60)"

    return f"""transform(transform(array(regexp_extract_all(text, '{pattern}', 0)), found -> struct(
            found, if(size(found) = 0, array(text), split(text, '{pattern}', -1)) as gaps)),
        m -> transform(array({_before_each(lengths, 'done + v')}), places -> transform(m.found, (f, i) -> named_struct(
            'start', places[i] + length(m.gaps[i]), 'end', places[i] + length(m.gaps[i]) + length(f), 'value', f,
            'before', if(length(m.gaps[i]) >= 60, right(m.gaps[i], 60), {said('greatest(i - 30, 0)', 'i', 'right')}),
            'after', if(m.gaps[i + 1] rlike '\\\\p{{L}}', left(m.gaps[i + 1], 60), {said('i + 1', 'least(i + 30, size(m.found))', 'left')}))))[0])[0]"""


def _apart(spans: str, known: str) -> str:
    """SQL for those of ``spans`` that overlap none of ``known``; ``spans`` don't overlap each other.

    Both are walked in order of their starts, once from either end.
    """
    marks = f"""array_sort(concat(transform({known}, k -> named_struct('start', k.start, 'i', -1, 'end', k.end)),
        transform({spans}, (s, i) -> named_struct('start', s.start, 'i', i, 'end', s.end))))"""
    latest = _before_each("transform(marks, m -> if(m.i < 0, m.end, 0))", "greatest(done, v)")
    # Counted back from a number above all places, the next start is the greatest one seen from the end.
    far = 1 << 30
    following = _before_each(f"transform(reverse(marks), m -> if(m.i < 0, {far} - m.start, 0))", "greatest(done, v)")
    return f"""transform(array({marks}), marks -> transform(array(struct({latest} as latest, reverse({following}) as following)), w ->
        transform(filter(transform(marks, (m, at) -> if(w.latest[at] <= m.start and {far} - w.following[at] >= m.end, m.i, -1)),
            i -> i >= 0), i -> {spans}[i]))[0])[0]"""


def _contexts(span: str) -> str:
    """SQL for the lexical patterns around a span: the two words before it, the words on either side, the name it is given to.

    Words with a digit or an at sign don't count, since they may be identifiers themselves.
    """
    between = "(?:[^\\\\s]*[0-9@][^\\\\s]*|[^\\\\p{L}])+"
    before = f"filter(split(lower({span}.before), '{between}'), w -> w != '')"
    after = f"filter(split(lower({span}.after), '{between}'), w -> w != '')"
    return f"""transform(array(struct({before} as b, {after} as a)), c -> filter(array(
        if(size(c.b) > 1, concat(c.b[size(c.b) - 2], ' ', c.b[size(c.b) - 1], ' _'), null),
        if(size(c.b) > 0 and size(c.a) > 0, concat(c.b[size(c.b) - 1], ' _ ', c.a[0]), null),
        if(size(c.b) > 0 and {span}.before rlike '[=:]\\\\s*$', concat(c.b[size(c.b) - 1], ' = _'), null)), p -> p is not null))[0]"""


def _trusted_contexts(seen: DataFrame) -> DataFrame:
    """Contexts (``context``, ``kind``, ``score``) that hold identifiers of one kind reliably.

    ``seen`` has each different pair of context and value once, with the
    value's kind or NULL. A context's score is the mean score of the values
    in it; known identifiers score 1 for their kind, and in every round the
    other values take the best score of their trusted contexts.
    """
    seen = stored(seen)
    per_context = seen.groupBy("context").agg(F.count("*").alias("values"))
    known = seen.where("kind is not null").select("context", "value", "kind", F.lit(1.0).alias("score"))
    others = seen.where("kind is null").select("context", "value")
    scored = known
    for _ in range(ROUNDS):
        trusted = stored(
            scored.groupBy("context", "kind")
            .agg(F.sum("score").alias("sum"), F.count_if(F.col("score") == 1).alias("seeds"))
            .where(f"seeds >= {LEAST_SEEDS}")
            .join(per_context, "context")
            .select("context", "kind", (F.col("sum") / F.col("values")).alias("score"))
            .where(f"score >= {LEAST_SCORE}")
        )
        values = joined_per_key(others, trusted, "context").groupBy("value", "kind").agg((0.99 * F.max("score")).alias("score"))
        scored = known.unionByName(others.join(values, "value").select("context", "value", "kind", "score"))
    return trusted


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns one row per input row: the id, ``known`` (well-formed e-mail
    and IP addresses, card and phone numbers) and ``found`` (secrets and
    further identifiers), each an array of ``start``, ``place``, ``end`` and ``kind``
    in order; places count characters from 0, ends are exclusive, ``place``
    is the kind's rank. NULL is an empty text; other columns are ignored.

    The well-formed ones, and long values behind the name of a credential,
    seed a search: the words around them make
    patterns, patterns that hold identifiers of one kind almost only are
    trusted, and words with digits or an at sign that stand in a trusted
    pattern count as identifiers too. Each pair of pattern and value counts
    once, so copied documents don't add weight.
    """
    texts = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    for place, (kind, (pattern, valid)) in enumerate(KINDS.items()):
        found = _matches(pattern)
        sign = {"email": "@", "phone": "+"}.get(kind)
        if sign:
            found = f"if(contains(text, '{sign}'), {found}, cast(array() as array<{_SPAN}>))"
        valid = valid.replace("value", "s.value")
        texts = texts.withColumn(
            f"_{kind}",
            F.expr(
                f"""transform(filter({found}, s -> {valid}), s -> named_struct(
                'start', s.start, 'place', {place}, 'end', s.end, 'kind', '{kind}', 'value', s.value, 'contexts', {_contexts('s')}))"""
            ),
        )
    texts = texts.withColumn("known", F.array_sort(F.concat(*(f"_{k}" for k in KINDS))))
    opening, closing = "([{<\"", ".,;:!?)]}>\""
    # A bracket around the first of several groups belongs to them.
    bare = f"if(s.value rlike '^[(][0-9]+[)][ -]*[0-9]', s.value, ltrim('{opening}', s.value))"
    # A quoted value ends with its quotes.
    core = f"rtrim('{closing}', if(startswith(s.value, '\"'), substring_index({bare}, '\"', 1), {bare}))"
    name = SECRET_NAME.replace("'", "\\x27")
    start = f"s.start + length(s.value) - length({bare})"
    likely = "contains(s.value, '@') or length(regexp_replace(s.value, '[^0-9]', '')) >= 4"
    other = f"""transform(filter({_matches(_CANDIDATE)}, s -> {likely}), s -> named_struct(
        'start', {start}, 'end', {start} + length({core}), 'value', {core}, 'contexts', {_contexts('s')},
        'kind', if(lower(s.before) rlike r'{name}' and {core} rlike r'{SECRET_VALUE}', 'secret', null)))"""
    spans = stored(
        texts.select(id_col, "known", F.expr(f"transform(array({other}), other -> {_apart('other', 'known')})[0]").alias("other"))
        .withColumn("_row", F.monotonically_increasing_id())
    )

    def each(column: str) -> DataFrame:
        return spans.select("_row", F.explode(column).alias("s")).select("_row", "s.*")

    pairs = each("known").select(F.explode("contexts").alias("context"), "value", "kind").unionByName(
        each("other").select(F.explode("contexts").alias("context"), "value", "kind")
    )
    trusted = _trusted_contexts(pairs.distinct())
    candidates = each("other").select("_row", "start", "end", F.explode("contexts").alias("context"))
    secrets = each("other").where("kind is not null").select("_row", "start", "end", "kind", F.lit(1.0).alias("score"))
    new = (
        joined_per_key(candidates, trusted, "context")
        .select(secrets.columns)
        .unionByName(secrets)
        .groupBy("_row", "start", "end")
        .agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
        .withColumn("place", F.expr(f"array_position(array({', '.join(map(repr, [*KINDS, 'secret']))}), kind) - 1").cast("int"))
        .groupBy("_row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "place", "end", "kind"))).alias("found"))
    )
    plain = "transform(known, s -> named_struct('start', s.start, 'place', s.place, 'end', s.end, 'kind', s.kind))"
    return (
        spans.select("_row", id_col, F.expr(plain).alias("known"))
        .join(new, "_row", "left")
        .select(id_col, "known", F.expr("coalesce(found, filter(known, s -> false))").alias("found"))
    )
