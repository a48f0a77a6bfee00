('Atlas shops', 'Canoe outfitters', 'Kite, yarn, and puzzle shops')
