SELECT group_name, LABEL_NAME FROM (SELECT DISTINCT group_name, unnest(labels) AS LABEL_NAME FROM label_vocabulary) WHERE LABEL_NAME IS NOT NULL
