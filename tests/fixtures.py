"""Small inputs built by the tests. All names, places and amounts are made up."""

from __future__ import annotations

HEADER = "date,ref,amount,card,name,city,account,branch,lat,lon,description"

# Twelve data lines: both period bounds, rows equal once normalised (2 and 3),
# the 500 threshold, every category rule, the default category and a spend tie.
GOLDEN_ROWS = [
    "1/1/09 0:00,x,1200,Visa,Ana,Madrid,1001,x,40.4,-3.7,Cinema",
    "1/2/09 6:17,x,1200,visa, ana ,Madrid ,1001,x,40.4,-3.7,Restaurant",
    "1/2/09 6:17,x,1200,Visa,Ana,Madrid,1001,x,40.4,-3.7,Restaurant",
    "1/15/09 12:30,x,750.5,Amex,Ana,Lyon,1002,x,45.76,4.84,Rent",
    "1/10/09 9:05,x,500,Visa,Bo,Lyon,2001,x,45.76,4.84,Car Insurace",
    "1/29/09 23:59,x,500.01,Mastercard,Bo,Lyon,2001,x,45.76,4.84,Car Insurance",
    "1/30/09 0:00,x,80,Mastercard,Bo,Madrid,2001,x,40.4,-3.7,Sports",
    "1/31/09 10:00,x,40,Diners,Cy,Porto,3001,x,41.15,-8.61,Shopping Mall",
    "12/31/08 23:59,x,900,Diners,Cy,Porto,3001,x,41.15,-8.61,Leasing",
    "01/20/09 18:45,x,60,Visa,Cy,Porto,3001,x,41.15,-8.61,Home Insurance",
    "1/21/09 8:00,x,700,Visa,Di,Porto,4001,x,41.15,-8.61,Life Insurance",
    "1/22/09 8:00,x,300,Amex,Di,Madrid,4001,x,40.4,-3.7,Groceries",
]

# Dirty lines, each with one defect.
DIRTY_ROWS = [
    HEADER,  # header repeated inside the file: dropped
    "",  # blank: dropped
    '1/3/09 7:00,x,20,Visa,"Lee, Jo",Lyon,5001,x,45.76,4.84,Cinema',  # quoted comma
    "1/3/09 7:01,x,abc,Visa,Ed,Lyon,5002,x,45.76,4.84,Cinema",  # bad amount
    "1/3/09 7:02,x,NaN,Visa,Ed,Lyon,5002,x,45.76,4.84,Cinema",  # NaN amount
    "13/32/09 25:61,x,20,Visa,Ed,Lyon,5002,x,45.76,4.84,Cinema",  # impossible time
    "1/3/09 7:03,x,20,Visa,Ed,Lyon, 5002,x,45.76,4.84",  # ten fields, spaced account
    "1/3/09 7:04,x,20,Visa,,Lyon,5002,x,45.76,4.84,Restaurant ,extra",  # empty name, twelve fields
    '1/3/09 7:05,x,"13,000",Visa,Ed,Lyon,5002,x,45.76,4.84,Cinema',  # thousands separator
    "1/3/09 7:06,x,20,Visa,Ed,Lyon,5002,x,,4.84,Cinema",  # missing latitude
]


def lines_rows(files: dict[str, list[str]]) -> list[tuple]:
    """(line_id, file_name, line_no, line) rows for files given as lists of data lines."""
    rows, line_id = [], 1
    for name, data in files.items():
        for no, text in enumerate([HEADER, *data], start=1):
            rows.append((line_id, name, no, text))
            line_id += 1
    return rows


LINES_DDL = "line_id bigint, file_name string, line_no int, line string"
