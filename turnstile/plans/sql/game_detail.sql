-- The standard selection with a flag on games at its highest attendance.
SELECT *, attendance = (SELECT max(attendance) FROM standard_selection) AS is_max FROM standard_selection
