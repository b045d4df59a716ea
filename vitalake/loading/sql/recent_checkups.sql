SELECT * FROM medical_checkups WHERE year(checkup_date) >= 2020
