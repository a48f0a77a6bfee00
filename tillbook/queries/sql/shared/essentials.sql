('Pantry markets', 'Charging depots')
