-- change_risk
SELECT * FROM risk
