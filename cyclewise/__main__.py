from cyclewise.cli import main

main()
