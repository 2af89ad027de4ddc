SELECT full_name_nd AS Output_City, CASE WHEN full_name_nd IS NOT NULL AND trim(full_name_nd, ' ') <> '' THEN 'No' ELSE 'Yes' END AS Output_BlankCity FROM (SELECT DISTINCT full_name_nd FROM gazetteer)
