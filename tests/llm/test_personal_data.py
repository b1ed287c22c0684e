"""Personal-data scan against plain regular expressions. All addresses and numbers here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

from riskline.llm import jobs, personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def right_card(text):
    digits = [int(c) for c in text if c.isdigit()]
    total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
    return 13 <= len(digits) <= 19 and total % 10 == 0


def plain_spans(text):
    digits = lambda s: sum(c.isdigit() for c in s)
    kinds = [("email", EMAIL, lambda s: True), ("ip", IP, lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", CARD, right_card), ("phone", PHONE, lambda s: 9 <= digits(s) <= 15)]
    return [(kind, *m.span()) for kind, pattern, check in kinds for m in pattern.finditer(text) if check(m.group())]


def base_spans(text):
    return [(personal_data.KINDS[s.kind], s.start, s.end) for s in personal_data.find_spans(text) if s.kind < 4]


def test_spans_of_all_documents_equal_a_plain_search(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in jobs.read(spark, sf001, "documents").collect()}
    rows = jobs.document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts) and sum(r.n_email + r.n_phone + r.n_ip + r.n_card for r in rows) > 50
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()


def test_random_texts_equal_a_plain_search():
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choice("a@.1 2+-(5)é") for _ in range(draw.randrange(40)))
        assert base_spans(text) == plain_spans(text), text


def test_checksums_and_context():
    found = lambda text: {(personal_data.KINDS[s.kind], text[s.start:s.end]) for s in personal_data.find_spans(text)}
    assert found("card 4111 1111 1111 1111, not 4111 1111 1111 1112") == {("card", "4111 1111 1111 1111")}
    assert found("to DE89 3704 0044 0532 0130 00 NOW") == {("iban", "DE89 3704 0044 0532 0130 00")}
    assert found("to DE88 3704 0044 0532 0130 00 NOW") == set()
    assert found("SSN: 123-45-6789") == {("social", "123-45-6789")} and found("part 123-45-6789") == set()
    assert found("call (555) 555-0100") == {("local_phone", "(555) 555-0100")} and found("at (555) 555-0100") == set()
    assert found("call +1 (555) 555-0100") == {("phone", "+1 (555) 555-0100")}
    near, far = "my email is a@b.example", "a@b.example"
    assert personal_data.find_spans(near)[0].score > personal_data.find_spans(far)[0].score


def test_long_texts_take_linear_time():
    start = time.monotonic()
    for unit in ("a", "1", "a@", "1.", "+1 ", "1 ", "AB12", "+1(", "@", "a@b.c "):
        personal_data.find_spans(unit * (400_000 // len(unit)))
    assert time.monotonic() - start < 30


def test_odd_rows_and_masks(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "x"), (2, "é me@here.example or 10.0.0.1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.personal_data(docs).collect()
    assert [len(r.spans) for r in found] == [0, 0, 0, 2]
    assert personal_data.masked_text(found[3].text, found[3].spans) == "é [email] or [ip]"
    assert personal_data.personal_data_summary(personal_data.personal_data(docs.limit(0))).count() == 0
