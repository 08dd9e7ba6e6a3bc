-- uses: accepted_line_parameters
SELECT line_id, ip, access_time, event_date, uid, params['sid'] AS sid, event_name, params['pl'] AS platform,
       params['b_n'] AS browser_name, params['b_v'] AS browser_version, params['os_n'] AS os_name,
       params['pid'] AS product_id, params['url'] AS url, params['ref'] AS referrer, params['tt'] AS title,
       params['kw'] AS keyword, params['ct'] AS client_time, params['ver'] AS tracker_version, params['sdk'] AS sdk,
       params['b_rst'] AS screen, params['b_usa'] AS user_agent, params['l'] AS language
FROM accepted_line_parameters
