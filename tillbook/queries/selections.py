"""Labels, sector codes and cutoff dates used by the standard reports."""

from datetime import date

TOTAL = "All trade and dining, total"
PASTIME_LABELS = ("Atlas shops", "Canoe outfitters", "Kite, yarn, and puzzle shops")
HAT_LABELS = ("Gentlemen's hat shops", "Ladies' hat shops")
ESSENTIAL_LABELS = ("Pantry markets", "Charging depots")

SECTOR_CODES = ("631", "632", "633", "634", "635", "641", "642", "643", "651", "652")

REPORTING_CUTOFFS = (date(2024, 7, 1), date(2025, 1, 1), date(2025, 7, 1))
