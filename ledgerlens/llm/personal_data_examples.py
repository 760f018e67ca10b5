"""A small labelled table for the personal-data tagger.

All lines, names, numbers and addresses are made up for training. Personal data
is marked as ``[kind value]``; everything else is ordinary text. ``EXAMPLES``
are written out; ``number_lines`` adds numbers in the formats of many countries
and numbers that only look like them.
"""

from __future__ import annotations

import random

EXAMPLES = """
write to [email anna.berg@example.com] before friday
mail [email k.lund@example.org] or [email office@mail.example.net]
contact: [email j_doe99@example.com], thanks
reply at [email root@localhost] if the job fails
his address [email maria@intranet] works only inside
copy [email sales-team@shop.example.com] on the offer
call [phone +1 (555) 010-0142] after nine
phone [phone +44 555 0100 177] or visit us
reach me on [phone (555) 010-0187] tonight
tel. [phone 555-010-0119] ask for Lee
our number is [phone (555) 010 0163] since may
fax [phone 555.010.0155] and post
ring [phone 555-0100] for the desk
dial [phone +49 555 010 0123] from abroad
server [ip 192.0.2.17] is down
logged in from [ip 198.51.100.4] twice
ping [ip 203.0.113.250] gave no answer
the host [ip 192.0.2.200] and [ip 192.0.2.201] moved
paid with [card 4111 1111 1111 1111] yesterday
card [card 5555-5555-5555-4444] expires soon
number [card 4012888888881881] was refused
use [card 4242 4242 4242 4242] for the test
the meeting on 2021-05-14 starts at 10:30 sharp
chapter 12 has 45 pages and 3 maps
order 4711 of 1999 was sent with 12 boxes
version 3.11.2 fixes 17 bugs since 3.10
licensed under version 3 of the terms
token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432" in the file
key = "ab12cd34ef56ab12cd34ef56ab12cd34" must stay secret
he scored 98.5 points in 2018 and 97 in 2019
see pages 120-145 and table 7.2.1 there
the price rose from 1,250.00 to 1,399.99 last year
parcel 1234567890123456 left at 08:15
account 9999888877776666 was closed in 2020
meet @ the corner at 5 tomorrow
follow @newsdesk for 24 hours
a ratio of 16:9 or 4:3 looks fine
rooms 101, 102 and 103 are free from 1 to 5 june
the 1st of 10 runs took 3.5 seconds
build 20210514.3 of release 7 passed 1203 tests
id 550e8400-e29b-41d4-a716-446655440000 was reused
isbn 978-0-00-000000-2 is out of print
""".strip().split("\n")

# In formats, 0 stands for any digit and 1-9 for themselves.
PHONE_FORMATS = """
555-000-0000
(000) 000-0000
(000)000-0000
000.000.0000
5550000000
020 0000 0000
0000 000000
00000 000 000
01 00 00 00 00
06.00.00.00.00
030/0000000
0300 0000000
000-0000
000 000 000
09000 000000
+10 000 000 000
""".strip().split("\n")
PHONE_LINES = """
call # now
please call # after nine
ring # or write
phone: #
phone #
tel. # (office)
tel: # and fax: #
telephone # is answered daily
my number is # and i am home
mobile # any time
text me at # tonight
text # for a reply
fax # or post it
reach the desk on #
reach me at # this week
contact # for details
contact: #
dial # from outside
whatsapp #
his cell is #
""".strip().split("\n")
OTHER_LINES = """
order 0000000000 was sent
invoice 0000-0000 is paid
parcel no. 000000000000 left
ticket 0000000 is open
account 0000000000 was closed
serial 000-000-000 is stamped on it
isbn 000-0-00-000000-0
from 2000 to 2000 it grew
on 2000-00-00 it rained
the 00.00.2000 edition
at 00:00 and 00:00 daily
it sold 000 000 copies
about 0,000,000 people live there
a total of 00000000 rows
pages 000-000 and 000
in 1900, 1900 and 2000
scores of 00 00 00 and 00
rows 000 000 000 were read
000 0000 0000
00 00 00 00 00
timestamp 1600000000 in the log
size 0000000000 bytes
id 0000000000
part 00.0000 fits
we counted 000 birds and 0000 eggs
version 0.00.0 build 0000
call 0 of 00 failed
the phone has 00 gb and costs 000
text 00 of chapter 0
put a dot at the end
the red dot is at example 0
meet me at the dot on the map
the dot at noon moved
""".strip().split("\n")
SPELLED_LINES = """
write to [email {a} at {b} dot com]
mail [email {a} at {b} dot org] please
reach me: [email {a} (at) {b} (dot) net]
my address is [email {a} at {b} dot net] since may
[email {a} at {b} dot com]
[email {a} at {b} dot org] answers
""".strip().split("\n")


def number_lines(count: int = 600, seed: int = 7) -> list[str]:
    """``count`` made-up lines, half of them with a phone number or a spelled-out email."""
    rng = random.Random(seed)
    digits = lambda text: "".join(str(rng.randrange(10)) if c == "0" else c for c in text)
    # Random letters, so that the surroundings are learned and not the names.
    name = lambda: "".join(rng.choices("aeioulnrstmkdbp", k=rng.randint(3, 9)))
    lines = []
    for k in range(count):
        if k % 8 == 0:
            lines.append(rng.choice(SPELLED_LINES).format(a=name(), b=name()))
        elif k % 2:
            lines.append(digits(rng.choice(OTHER_LINES)))
        else:
            number = lambda: f"[phone {digits(rng.choice(PHONE_FORMATS))}]"
            lines.append("".join(number() if c == "#" else c for c in rng.choice(PHONE_LINES)))
    return lines
