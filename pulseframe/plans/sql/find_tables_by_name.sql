SELECT table_name FROM metric_registry WHERE contains(table_name, 'EnergyBurned')
