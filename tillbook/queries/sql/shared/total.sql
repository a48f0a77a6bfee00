'All trade and dining, total'
