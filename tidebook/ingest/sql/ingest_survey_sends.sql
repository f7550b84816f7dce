-- The invitation lines of the accepted files.
SELECT under['Survey ID'].txt AS survey_id, under['Customer ID'].id AS client_id,
       under['Assessor'].code AS adviser_code, under['Data de Entrega'].day AS delivered_on,
       under['Data da Resposta'].day AS answered_on, under['Survey status'].txt AS status,
       under['Invitation opened'].txt AS opened, loaded_at
FROM parsed_lines ANTI JOIN refused_headers USING (file_path, loaded_at)
WHERE feed = 'nps_envios'
