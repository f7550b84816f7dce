-- The answer lines of the accepted files.
SELECT under['Survey ID'].txt AS survey_id, under['Customer ID'].id AS client_id,
       under['Assessor'].code AS adviser_code, under['Delivered on date'].day AS delivered_on,
       under['Data da Resposta'].day AS answered_on, under['NPS Assessor'].num::DECIMAL(18, 1) AS adviser_score,
       under['NPS Casa'].num::DECIMAL(18, 1) AS firm_score,
       under['Recomendaria Assessor'].txt AS would_recommend, under['Razão NPS'].txt AS reason,
       under['Comentário'].txt AS remark, under['Link to Response'].txt AS link,
       under['Link to Response#2'].txt AS link_2, loaded_at
FROM parsed_lines ANTI JOIN refused_headers USING (file_path, loaded_at)
WHERE feed = 'nps_respostas'
