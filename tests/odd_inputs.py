"""Edge-case and malformed CSV exports and image files, shared by the batch and streaming tests."""

from datetime import timedelta

import numpy as np

from tests.support import HEADER, NOON, png_bytes

# Synthetic CSV lines, most of them deliberately malformed, mapped to their rejection reason (None if valid).
EDGE_CASE_LINES = {
    "1,5,0,1,2,3,4,1.0,6,7": None,
    '"2","5","","NA","NaN","3","4","0.25","6","7"': None,
    "-3,-0,-2147483648,2147483647,0000000000000000000002,,NA,-1,-9223372036854775808,9223372036854775807": None,
    "4,5,2147483648,1,2,3,4,1.0,6,7": "bad_value",
    "5,9223372036854775808,0,1,2,3,4,1.0,6,7": "bad_value",
    "6,5,0,1,2,3,4," + "9" * 400 + ",6,7": "bad_value",
    "7, 5,0,1,2,3,4,1.0,6,7": "bad_value",
    "8,+5,0,1,2,3,4,1.0,6,7": "bad_value",
    "9,5.0,0,1,2,3,4,1.0,6,7": "bad_value",
    "10,5,0,1,2,3,4,1.,6,7": "bad_value",
    "11,5,0,1,2,3,4,nan,6,7": "bad_value",
    "12,٥,0,1,2,3,4,1.0,6,7": "bad_value",
    '13,"1,204",0,1,2,3,4,1.0,6,7': "bad_value",
    '14,"5""",0,1,2,3,4,1.0,6,7': "bad_value",
    "15,5,0,1,2,3,4,1.0,6,7\u2028": "bad_value",
    "16,5,0,1,2\r,3,4,1.0,6,7": "bad_value",
    ",x,0,1,2,3,4,1.0,6,7": "bad_value",
    HEADER: "bad_value",
    "NA,5,0,1,2,3,4,1.0,6,7": "no_id",
    ",,,,,,,,,": "no_id",
    '17,5,0,1,2,3,4,1.0,6,"7': "field_count",
    "18,5,0,1,2,3,4,1.0,6,7,": "field_count",
    " ": "field_count",
    "19," + '"a,""b"' * 50_000: "field_count",
}

EDGE_CASE_CSV_FILES = [
    (1, "a.csv", NOON, "\n".join([HEADER, *EDGE_CASE_LINES])),
    (
        2,
        "b.csv",
        NOON,
        f"\ufeff{HEADER}\r\n\r\n1,8,,1,2,3,4,1.0,6,7\r\n1,9,,1,2,3,4,1.0,6,7\r\n",
    ),
    (
        3,
        "late.csv",
        NOON - timedelta(days=400),
        f"{HEADER}\n1,1,1,1,1,1,1,1,1,1\n20,1,1,1,1,1,1,1,1,1\n",
    ),
    (
        4,
        "new.csv",
        NOON + timedelta(days=1),
        'id,"a ""b""",c\n1,1.5,\n99999999999999999999,x,NA\n',
    ),
    (5, "null.csv", NOON, None),
    (6, "empty.csv", NOON, ""),
    (7, "header.csv", NOON, HEADER),
]

RNG = np.random.default_rng(4)
IMAGES = {
    1: RNG.integers(0, 256, (64, 64, 1)),
    2: RNG.integers(0, 256, (5, 131, 3)),
    3: RNG.integers(0, 256, (9, 1, 4)),
}
VALID_PNG = png_bytes(IMAGES[1], [4])

# Synthetic image files; the later ones are deliberately corrupted.
IMAGE_FILES = [
    (1, "normal/a.png", NOON, VALID_PNG),
    (2, "covid/normal/deep/ö b.txt", NOON, png_bytes(IMAGES[2], [0, 1, 2, 3, 4])),
    (3, "otherInfection/c", NOON, png_bytes(IMAGES[3], [3])),
    (4, "Normal/copy.png", NOON, VALID_PNG),
    (5, "pneumonia/null.png", NOON, None),
    (6, "pneumonia/empty.png", NOON, b""),
    (7, "normal/notes.png", NOON, VALID_PNG[:7]),
    (8, "normal/cut.png", NOON, VALID_PNG[:-1]),
    (
        9,
        "covid/flipped-bit.png",
        NOON,
        VALID_PNG[:99] + bytes([VALID_PNG[99] ^ 1]) + VALID_PNG[100:],
    ),
    (10, "unsorted/cut.png", NOON, VALID_PNG[:40]),
]
