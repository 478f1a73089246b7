WITH {metric_rows}
SELECT table_name, subject_id, "timestamp", value, unit,
       CASE WHEN table_name = 'bodymass'
            THEN CASE unit WHEN 'lb' THEN value WHEN 'kg' THEN value / 0.45359237 WHEN 'st' THEN value * 14 END
            ELSE CASE unit WHEN 'kcal' THEN value WHEN 'Cal' THEN value WHEN 'cal' THEN value / 1000
                           WHEN 'kJ' THEN value / 4.184 END
       END AS converted
FROM kept WHERE table_name IN ('bodymass', 'ActiveEnergyBurned', 'BasalEnergyBurned')
