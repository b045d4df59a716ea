WITH loaded AS MATERIALIZED ${layer_sizes}, refreshed AS MATERIALIZED (
    WITH customers AS (FROM customers_snapshot),
        medical_checkups AS (FROM medical_checkups_snapshot),
        blood_pressure_readings AS (FROM blood_pressure_readings_snapshot),
        blood_sugar_readings AS ${snapshot_glucose_readings},
        cholesterol_readings AS ${snapshot_lipid_readings},
        sodium_readings AS ${snapshot_sodium_readings}
    FROM ${layer_sizes}
), snapshot_merged AS (
    WITH customers AS (FROM customers_snapshot UNION ALL FROM main.customers ANTI JOIN customers_snapshot USING (customer_id)),
        medical_checkups AS (
            FROM medical_checkups_snapshot
            UNION ALL FROM main.medical_checkups ANTI JOIN medical_checkups_snapshot USING (checkup_id)),
        blood_pressure_readings AS (
            FROM blood_pressure_readings_snapshot
            UNION ALL FROM main.blood_pressure_readings ANTI JOIN blood_pressure_readings_snapshot USING (reading_id)),
        blood_sugar_readings AS (
            FROM ${snapshot_glucose_readings}
            UNION ALL FROM main.blood_sugar_readings ANTI JOIN ${snapshot_glucose_readings} USING (reading_id)),
        cholesterol_readings AS (
            FROM ${snapshot_lipid_readings}
            UNION ALL FROM main.cholesterol_readings ANTI JOIN ${snapshot_lipid_readings} USING (reading_id)),
        sodium_readings AS (
            FROM ${snapshot_sodium_readings}
            UNION ALL BY NAME FROM main.sodium_readings ANTI JOIN ${snapshot_sodium_readings} USING (reading_id))
    FROM ${layer_sizes}
)
SELECT unnest(if(layer = 'analytics', [1, 2, 3], [1])) AS run_no, * FROM loaded
UNION ALL SELECT 2, * FROM snapshot_merged WHERE layer != 'analytics'
UNION ALL SELECT unnest(if(layer = 'analytics', [4], [3, 4])), * FROM refreshed
