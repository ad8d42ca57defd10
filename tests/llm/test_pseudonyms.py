"""Pseudonyms keep the format, link equal values and differ for different ones.

All names, numbers and keys in this file are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
import time

import pytest

from carrierlake.llm.pseudonyms import Cipher, luhn_digit, person_digits, pseudonymise, pseudonymise_texts

SCHEMA = "doc_id long, text string, n_replaced string, kind string"
CIPHER = Cipher(b"key for these tests")


@pytest.mark.parametrize("n", [1, 2, 7, 100, 1000, 4097])
def test_every_permutation_is_one_to_one(n):
    assert sorted(CIPHER.permute(v, n, "test") for v in range(n)) == list(range(n))


def test_formats_stay_valid():
    card, person = "411111111111111", "123456789"
    card, person = card + luhn_digit(card), person + person_digits(person)
    text = (f"card {card}, id {person[:3]}.{person[3:6]}.{person[6:9]}-{person[9:]}, born 1980-02-29 or 31/12/1999, "
            f"host 10.0.0.255, phone (555) 123-4567, mail jo.doe@mail.example.com, key {'0af3' * 10}")
    new, replaced = pseudonymise(text, CIPHER)
    assert replaced == 8
    shape = lambda s: re.sub(r"[a-z]", "a", re.sub(r"\d+", "0", s))
    assert shape(new.split(", key")[0]) == shape(text.split(", key")[0])
    found = re.search(r"card (\d+), id ([\d.-]+), born (\S+) or (\S+), host (\S+),", new)
    assert luhn_digit(found[1][:-1]) == found[1][-1]
    digits = re.sub(r"\D", "", found[2])
    assert person_digits(digits[:9]) == digits[9:]
    dt.date.fromisoformat(found[3])
    dt.datetime.strptime(found[4], "%d/%m/%Y")
    assert max(map(int, found[5].split("."))) < 256
    assert re.fullmatch("[0-9a-f]{40}", new.split("key ")[1])
    assert not set(re.findall(r"\d{3,}", text)) & set(re.findall(r"\d{3,}", new))


@pytest.mark.parametrize("key", ["0af3" * 10, "AKIA" + "ABCD1234" * 2, "ghp_" + "aB3d" * 6])
def test_a_key_has_one_pseudonym_assigned_or_not(key):
    new, replaced = pseudonymise(f'{key} and token = "{key}" and {key}', CIPHER)
    first, second, third = re.fullmatch(r'(\S+) and token = "(\S+)" and (\S+)', new).groups()
    assert first == second == third != key and replaced == 3


@pytest.mark.parametrize("key", ["0af39" * 20_000, "9" * 599 + "a", "Zk3b9" * 100, "Zk3b9" * 20_000])
def test_no_part_of_a_long_key_stays(key):
    new, replaced = pseudonymise(f"token = {key}", CIPHER)
    new = new.removeprefix("token = ")
    assert replaced == 1 and len(new) == len(key)
    same = [a == b for a, b in zip(key, new)]
    assert sum(same) < 0.2 * len(key) and "1" * 12 not in "".join("01"[x] for x in same)


def test_long_runs_take_linear_time():
    start = time.perf_counter()
    assert pseudonymise("a" * 2_000_000 + " @ " + "b." * 500_000, CIPHER)[1] == 0
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize("text", ["", "version 1.2.3", "300.1.2.3", "1980-02-30", "in 1999 and 2001", "page 12 of 345",
                                  "3.14159", "a@b", "word " * 1000, "population 12 345 678", "sum 100 200 300",
                                  "ISBN 978-3-16-148410-0", "ISBN 9783161484100", "order 4111111111111112"])
def test_other_text_stays(text):
    assert pseudonymise(text, CIPHER) == (text, 0)


def test_equal_values_link_across_documents(spark):
    rows = [(1, "host 192.0.2.7 wrote"), (2, "from 192.0.2.7"), (3, "from 192.0.2.8"), (4, None), (None, "x"), (1, "")]
    df = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], SCHEMA)
    got = pseudonymise_texts(df, b"k").collect()
    hosts = [re.search(r"\d+(?:\.\d+){3}", r.text)[0] for r in got[:3]]
    assert hosts[0] == hosts[1] != hosts[2] and "192.0.2.7" not in hosts
    assert [(r.doc_id, r.text, r.n_replaced) for r in got[3:]] == [(4, None, 0), (None, "x", 0), (1, "", 0)]
    assert pseudonymise_texts(df, b"other").first().text != got[0].text
    assert pseudonymise_texts(df.limit(0), b"k").count() == 0
