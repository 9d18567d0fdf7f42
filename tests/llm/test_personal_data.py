"""Personal data that the patterns miss: precision and recall on sentences the model has not seen."""

import re
from collections import Counter

import pyarrow as pa

from marketlane.llm import pii

# Labelled sentences, made up for this test; {kind:text} marks personal data.
HELD_OUT = """
You can reach the clinic on {phone:(0161) 496-0123} until noon.
Please ring {phone:0131 496 0777} and ask for the porter.
Her desk phone is {phone:555-014-7788}.
Text {phone:555.013.4411} if the gate is shut.
Two lines are open: {phone:(555) 012-9001} and {phone:(555) 012-9002}.
{phone:0117 4960 321} rings in the kitchen, not in the hall.
The hotline ({phone:+49 30 2312 5011}) is free of charge.
Dial {phone:+1 555 010 4567} from abroad.
Leave a message at {phone:020 7946 0642}, thanks.
Old number {phone:0171-5550-777} is dead.
Send it to {email:kim(at)example.net} by Friday.
Ask {email:lost.property[at]station.example.org} about the umbrella.
{email:R.Stone@example.com} and {email:pat_9@post.example.org} were copied in.
Sales are at {email:sales(at)shop.example.com}; returns go elsewhere.
My address: {email:n.o@example.co}.
She paid with {card:4222 2222 2222 2} last week.
Refund {card:3782-822463-10005} today.
Charge {card:5555.5555.5555.4444} instead.
The numbers {card:4242424242424242} {card:6011111111111117} were leaked.
Old card {card:6011 0009 9013 9424} has expired.
Requests from {ip:203.0.113.9} were blocked.
Ping {ip:192.0.2.200}, then {ip:198.51.100.77}.
The lease of {ip:10.20.30.40} ends at 14:05.
On 03.11.2023 we counted 4512 birds and 318 nests.
The flat costs 1,450.50 a month, up from 1,390.00 in 2022.
Ticket 88231907 was closed on 2023-12-01 at 09:15.
See ISBN 978-0-306-40615-7 on shelf 12.
Version 3.11.4 needs 512 MB, version 3.12 needs 640.
They won 4-1, 3-0 and 2-2 in three weeks.
Between 1914 and 1918 the mill made 20000 to 30000 sacks.
Rooms 101, 102 and 210-215 are being painted.
The hash a81f00c2d9e4 differs from 77be01aa3c52 in all digits.
Pages 100-120 and 230-245 were missing.
Mix 250 g flour, 125 ml milk and 2 eggs.
The train leaves at 17:42 from platform 9.
Meet @ noon, or mail it.
Invoice 2023/11/0045 is due in 30 days.
Parcels go to {email:depot[at]north.parcels.example.com}, letters to {email:post(at)example.org}.
Permit 118/2022/4410 covers plots 20/1 to 20/9.
Evenings: {phone:(0151) 496 0845}; weekends: {phone:555-019-2046}.
Scores of 12/15, 13/15 and 9/15 were common.
Is {phone:0121 496 0355} still right, or {phone:555.018.3307}?
Account {card:4000 0566 5566 5556} was closed, {card:5200.8282.8282.8210} too.
The log of 10/12/2024 lists 1024 errors in 86400 seconds.
Lot 4410-22 sold for 900, lot 4411-07 for 1200.
"""


def read(line):
    """The sentence without its marks, and its (kind, start, end)."""
    text, spans = "", []
    for plain, kind, found in re.findall(r"([^{]*)(?:\{(\w+):([^}]*)\})?", line):
        text += plain
        if kind:
            spans.append((kind, len(text), len(text) + len(found)))
        text += found
    return text, spans


def test_model_finds_what_patterns_miss():
    texts, truth = zip(*map(read, HELD_OUT.strip().splitlines()))
    right, model_right, found, wanted = Counter(), Counter(), Counter(), Counter()
    for (text, spans), true in zip(pii.personal_data(pa.array(texts), pii.trained_model()), truth):
        wanted.update(kind for kind, _, _ in true)
        for start, kind, end, by_model in spans:
            kind = pii.KINDS[kind]
            hit = (kind, start, end) in true
            found[kind] += 1
            right[kind] += hit
            model_right[kind] += hit and by_model
    for kind in pii.KINDS:
        assert right[kind] >= 0.9 * wanted[kind], kind
        assert right[kind] >= 0.9 * found[kind], kind
    # Over half of the data are in notations that the patterns do not cover.
    assert sum(model_right.values()) > sum(right.values()) / 2
