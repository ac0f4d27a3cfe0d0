-- The gameData of each document that is valid JSON.
SELECT game_id, json_extract(if(json_valid(body), body, NULL), '$.gameData') AS data FROM game_docs
