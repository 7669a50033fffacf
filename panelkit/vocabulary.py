"""Codes, labels and orders that the education comparison is defined by.

These values must match the published indicator catalog exactly, so they are
stated here once, as plain text, and every analysis takes them as defaults.
"""

# The economy compared with the income groups, and the group name it gets.
FOCAL_CODE = "BRA"
FOCAL_LABEL = "Brazil"

# Income groups in display order; the focal economy's own group comes first.
GROUP_ORDER = [
    "Brazil",
    "High income",
    "Upper middle income",
    "Lower middle income",
    "Low income",
]

# School enrollment (%), primary, secondary and tertiary, with display labels.
ENROLLMENT_CODES = ["SE.PRM.NENR", "SE.SEC.NENR", "SE.TER.ENRR"]
ENROLLMENT_LABELS = {
    "SE.PRM.NENR": "Primary Education",
    "SE.SEC.NENR": "Secondary Education",
    "SE.TER.ENRR": "Tertiary Education",
}
SECONDARY_ENROLLMENT_CODE = "SE.SEC.NENR"

# Government expenditure on education, % of GDP.
SPENDING_CODE = "SE.XPD.TOTL.GD.ZS"

# GDP per capita, constant US$.
GDP_PER_CAPITA_CODE = "NY.GDP.PCAP.KD"

# Children in employment, % of children ages 7-14.
CHILD_EMPLOYMENT_CODE = "SL.TLF.0714.ZS"

# Income share held by each fifth of the population, lowest fifth first.
INCOME_SHARE_CODES = [
    "SI.DST.FRST.20",
    "SI.DST.02ND.20",
    "SI.DST.03RD.20",
    "SI.DST.04TH.20",
    "SI.DST.05TH.20",
]
INCOME_SHARE_LABELS = {
    "SI.DST.FRST.20": "Lowest 20%",
    "SI.DST.02ND.20": "Second 20%",
    "SI.DST.03RD.20": "Third 20%",
    "SI.DST.04TH.20": "Fourth 20%",
    "SI.DST.05TH.20": "Highest 20%",
}
# Quintiles are displayed highest first.
INCOME_SHARE_DISPLAY_ORDER = list(reversed(INCOME_SHARE_CODES))
HIGHEST_SHARE_CODE = "SI.DST.05TH.20"
LOWEST_SHARE_CODE = "SI.DST.FRST.20"

# Total population; reported for nearly every economy.
POPULATION_CODE = "SP.POP.TOTL"

# Periods: the analysed decade, the recent five years, and every year on file.
DECADE = (2010, 2019)
RECENT = (2015, 2019)
ALL_YEARS = (2000, 2021)


def year_column(year: int) -> str:
    """Column name of one year in a wide table (``2015`` -> ``x2015``)."""
    return f"x{year}"


def year_columns(first: int, last: int) -> list[str]:
    """Column names of an inclusive run of years."""
    return [year_column(y) for y in range(first, last + 1)]
